-- uses: inventory_exposure, state_scorecard, scenarios
WITH cases AS (
    SELECT
        *,
        (SELECT avg(avg_delivery_risk_score) FROM state_scorecard) AS network,
        unnest((SELECT list(scenarios) FROM scenarios), recursive := true)
    FROM inventory_exposure
),
risks AS (
    SELECT
        *,
        least(
            1,
            (inventory_exposure_score * s + 0.16 * network + 0.18 * avg_delivery_risk_score) / 100
                + 0.18 * greatest(0, f - 1)
        ) AS risk
    FROM cases
)
SELECT
    scenario, series_id, category AS item_id, category, state_id AS store_id, state_id,
    {round2: forecast_units_28d * d} AS scenario_forecast_units_28d,
    {round4: risk} AS scenario_service_risk,
    {round2: revenue_at_risk * d * f * s} AS scenario_revenue_at_risk,
    CASE
        WHEN risk >= 0.62 - 1e-9 THEN 'Escalate '
        WHEN risk >= 0.38 - 1e-9 THEN 'Monitor '
        ELSE 'Maintain '
    END || scenario AS recommended_action
FROM risks
