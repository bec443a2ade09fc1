-- uses: recursive_forecast, inventory_exposure, ranked_predictions, seller_scorecard
-- uses: state_scorecard, scenario_grid, executive_kpis, action_queue, model_metrics
SELECT
    'demand_forecast' AS product,
    count(*) AS row_count,
    9 AS column_count,
    sum(forecast_revenue) AS control_total
FROM recursive_forecast
UNION ALL
SELECT 'inventory_exposure_recommendations', count(*), 20, sum(revenue_at_risk)
FROM inventory_exposure
UNION ALL SELECT 'delivery_risk_predictions', count(*), 15, sum(total_price) FROM ranked_predictions
UNION ALL SELECT 'seller_risk_summary', count(*), 8, sum(total_revenue) FROM seller_scorecard
UNION ALL SELECT 'state_delivery_summary', count(*), 6, sum(total_revenue) FROM state_scorecard
UNION ALL SELECT 'what_if_scenarios', count(*), 10, sum(scenario_revenue_at_risk) FROM scenario_grid
UNION ALL SELECT 'executive_kpis', count(*), 14, sum(forecast_units_28d) FROM executive_kpis
UNION ALL SELECT 'decision_action_queue', count(*), 6, sum(impact) FROM action_queue
UNION ALL SELECT 'model_metrics', count(*), 3, sum(value) FROM model_metrics
UNION ALL SELECT 'feature_importance', 18 + 19, 3, NULL
