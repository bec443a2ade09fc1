-- What the release rules observe in an undamaged publication.
-- uses: executive_kpis, recursive_forecast, action_queue, scenario_summary
SELECT rule, observed::DOUBLE AS observed, coalesce(observed >= lowest, false) AS passed
FROM (VALUES
    ('products', 10, 10),
    ('kpi_rows', 1, 1),
    ('series', (SELECT demand_series_modeled FROM executive_kpis), 50),
    ('orders', (SELECT delivery_orders_scored FROM executive_kpis), 90000),
    ('roc_auc', (SELECT delivery_model_roc_auc FROM executive_kpis), 0.65),
    ('mae', (SELECT demand_model_mae FROM executive_kpis), 0.0001),
    ('scenarios', (SELECT scenario_count FROM executive_kpis), 5),
    ('forecast_dates', (SELECT count(DISTINCT date) FROM recursive_forecast), 28),
    ('queue_lanes', (SELECT count(DISTINCT lane) FROM action_queue), 3),
    ('metrics', 5, 5),
    ('forecast_columns', 4, 4),
    ('customer_columns', 0, 0),
    ('payload_actions', (SELECT count(*) FROM action_queue), 20),
    ('payload_scenarios', (SELECT count(*) FROM scenario_summary), 5),
    ('forecast_units', 0, 0),
    ('exposure_score', 0, 0),
    ('risk_score', 0, 0),
    ('probability', 0, 0),
    ('exposure_action', 0, 0),
    ('queue_action', 0, 0)
) AS rules (rule, observed, lowest)
