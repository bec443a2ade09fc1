-- uses: state_scorecard, scenario_outlook
SELECT
    o.scenario AS scenario,
    customer_state,
    orders,
    position,
    avg_delivery_risk_score * o.multiplier AS scenario_risk,
    {tone: scenario_risk} AS tone,
    greatest(5, 100 * avg_delivery_risk_score / greatest(max(avg_delivery_risk_score) OVER (), 1))
        AS relative_risk_pct
FROM (
    SELECT *, unnest((SELECT list(scenario_outlook) FROM scenario_outlook)) AS o
    FROM state_scorecard
)
