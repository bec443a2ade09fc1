-- uses: inventory_exposure, recursive_forecast, scenario_grid
WITH children (series_id, child, detail, units, amount) AS (
    SELECT series_id, 'forecast', strftime(date, '%Y-%m-%d'), forecast_units, forecast_revenue
    FROM recursive_forecast
    UNION ALL
    SELECT series_id, 'scenario', scenario, scenario_forecast_units_28d, scenario_revenue_at_risk
    FROM scenario_grid
)
SELECT series_id, category, state_id, inventory_exposure_score, child, detail, units, amount
FROM inventory_exposure
JOIN children USING (series_id)
WHERE risk_level = 'High'
