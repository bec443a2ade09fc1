-- uses: action_queue, category_forecast, inventory_exposure, state_scorecard, seller_scorecard
-- uses: scenario_summary, model_metrics
SELECT 'actionQueue' AS section, position, title AS label, score AS value FROM action_queue
UNION ALL
SELECT 'demandByCategory', row_number() OVER (ORDER BY date, category), category, forecast_units
FROM category_forecast
UNION ALL
SELECT 'demandRisk', position, series_id, inventory_exposure_score
FROM inventory_exposure
WHERE position <= 34
UNION ALL
SELECT 'deliveryState', position, customer_state, avg_delivery_risk_score
FROM state_scorecard
WHERE position <= 30
UNION ALL
SELECT 'sellerRisk', position, seller_id, avg_delivery_risk_score
FROM seller_scorecard
WHERE position <= 30
UNION ALL
SELECT
    'scenarioSummary',
    row_number() OVER (ORDER BY scenario),
    scenario,
    if(isfinite(scenario_revenue_at_risk), scenario_revenue_at_risk, NULL)
FROM scenario_summary
UNION ALL
SELECT 'featureImportance', n, if(n <= 18, 'Demand Forecast', 'Late Delivery Risk'), NULL
FROM generate_series(1, 28) AS positions (n)
UNION ALL
SELECT 'modelMetrics', position, metric, value FROM model_metrics
