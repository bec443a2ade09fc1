-- uses: inventory_exposure, recursive_forecast, scenario_grid, ranked_predictions, action_queue
WITH lanes AS (SELECT * FROM inventory_exposure WHERE risk_level <> 'Low'),
days AS (SELECT * FROM recursive_forecast SEMI JOIN lanes USING (series_id)),
cases AS (SELECT * FROM scenario_grid SEMI JOIN lanes USING (series_id))
SELECT
    (SELECT sum(forecast_revenue) FROM days) AS forecast_revenue_28d,
    (SELECT sum(forecast_units) FROM days) AS forecast_units_28d,
    (SELECT avg(inventory_exposure_score) FROM lanes) AS avg_inventory_exposure,
    (SELECT count(*) FROM action_queue WHERE risk_level = 'High') AS high_risk_actions,
    (SELECT avg(delivery_risk_score) FROM ranked_predictions WHERE risk_level <> 'Low')
        AS avg_delivery_risk,
    (SELECT sum(scenario_revenue_at_risk) FROM cases WHERE scenario = 'Combined Disruption')
        AS scenario_revenue_at_risk
