-- uses: inventory_exposure, ranked_predictions, scenario_grid
WITH worst_cases AS (
    SELECT *, {round2: 100 * scenario_service_risk} AS score
    FROM scenario_grid
    ORDER BY scenario_service_risk DESC, scenario_revenue_at_risk DESC, scenario, series_id
    LIMIT 10
),
candidates (lane, title, score, risk_level, impact, action) AS (
    SELECT
        'Demand Forecast', category || ' / ' || state_id, inventory_exposure_score, risk_level,
        revenue_at_risk, recommended_action
    FROM inventory_exposure
    WHERE position <= 14
    UNION ALL
    SELECT
        'Delivery Risk', seller_state || ' To ' || customer_state, delivery_risk_score, risk_level,
        {round2: total_price}, 'review_promise_window'
    FROM ranked_predictions
    WHERE position <= 14
    UNION ALL
    SELECT
        'Scenario', scenario || ' / ' || category || ' / ' || state_id, score,
        CASE WHEN score <= 33 THEN 'Low' WHEN score <= 66 THEN 'Medium' ELSE 'High' END,
        scenario_revenue_at_risk, recommended_action
    FROM worst_cases
)
SELECT * REPLACE ({round1: score} AS score)
FROM (
    SELECT *, row_number() OVER (ORDER BY score DESC, impact DESC, lane, title) AS position
    FROM candidates
)
