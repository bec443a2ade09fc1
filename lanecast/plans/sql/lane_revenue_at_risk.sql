-- uses: lane_context
SELECT
    series_id,
    forecast_revenue_28d,
    if(abs(change) <= 1e-9, 0, change) AS demand_change_pct,
    least(greatest(demand_volatility / greatest(avg_recent_units, 1), 0), 3) AS volatility_index,
    least(greatest(demand_change_pct, 0), 1.5) / 1.5 AS growth_pressure,
    least(volatility_index, 2) / 2 AS volatility_pressure,
    least(greatest(avg_delivery_risk_score / 100, 0), 1) AS delivery_pressure,
    {round2: forecast_revenue_28d
        * (0.07 + 0.16 * volatility_pressure + 0.22 * growth_pressure + 0.24 * delivery_pressure)}
        AS revenue_at_risk
FROM (
    SELECT *, forecast_units_28d / greatest(28 * avg_recent_units, 1) - 1 AS change
    FROM lane_context
)
