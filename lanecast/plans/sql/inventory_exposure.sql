-- uses: lane_context, lane_revenue_at_risk
WITH weighed AS (
    SELECT
        c.*, demand_change_pct, volatility_index, revenue_at_risk,
        0.34 * growth_pressure + 0.25 * volatility_pressure + 0.23 * delivery_pressure
            + 0.18 * c.forecast_revenue_28d / greatest(max(c.forecast_revenue_28d) OVER (), 1) AS raw
    FROM lane_context c
    JOIN lane_revenue_at_risk USING (series_id)
),
scaled AS (
    SELECT *, 100 * raw / greatest((SELECT quantile_cont(raw, 0.96) FROM weighed), 0.01) AS points
    FROM weighed
),
scored AS (
    SELECT
        * EXCLUDE (raw, points),
        {round1: least(greatest(points, 0), 100)} AS inventory_exposure_score
    FROM scaled
)
SELECT
    *,
    CASE
        WHEN inventory_exposure_score <= 40 THEN 'Low'
        WHEN inventory_exposure_score <= 70 THEN 'Medium'
        ELSE 'High'
    END AS risk_level,
    CASE
        WHEN inventory_exposure_score >= 70 THEN 'reserve_capacity'
        WHEN avg_delivery_risk_score >= 45 - 1e-9 THEN 'delivery_guardrails'
        WHEN demand_change_pct > 0.12 + 1e-9 THEN 'watch_acceleration'
        WHEN volatility_index > 1 + 1e-9 THEN 'monitor_volatility'
        ELSE 'maintain_baseline'
    END AS recommended_action,
    row_number() OVER (ORDER BY inventory_exposure_score DESC, forecast_revenue_28d DESC, series_id)
        AS position
FROM scored
