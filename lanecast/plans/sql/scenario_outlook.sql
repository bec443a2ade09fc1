-- uses: scenario_summary
SELECT
    scenario,
    scenario_service_risk,
    scenario_revenue_at_risk,
    if(scenario_forecast_units_28d = 0, 1, scenario_forecast_units_28d / if(base = 0, 1, base))
        AS multiplier,
    CASE
        WHEN scenario_service_risk > 0.58 THEN 'protect'
        WHEN scenario_service_risk > 0.34 THEN 'watch'
        ELSE 'within_limits'
    END AS outlook,
    {tone: 100 * scenario_service_risk} AS tone
FROM (
    SELECT *, max(scenario_forecast_units_28d) FILTER (scenario = 'Base Case') OVER () AS base
    FROM scenario_summary
)
