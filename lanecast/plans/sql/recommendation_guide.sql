-- uses: inventory_exposure, scenario_grid, action_queue
WITH recommended (source, action, money) AS (
    SELECT 'inventory_exposure', recommended_action, revenue_at_risk FROM inventory_exposure
    UNION ALL
    SELECT 'scenario_grid', recommended_action, scenario_revenue_at_risk FROM scenario_grid
    UNION ALL
    SELECT 'action_queue', action, impact FROM action_queue
),
tallied AS (
    SELECT
        source, action, action[strpos(action, ' ') + 1:] AS scenario, count(*) AS cases,
        coalesce(sum(round(100 * money)) / 100, 0) AS impact
    FROM recommended
    GROUP BY source, action
)
SELECT
    source, action,
    CASE split_part(action, ' ', 1)
        WHEN 'reserve_capacity' THEN 'Book stock and transport capacity for this lane now.'
        WHEN 'delivery_guardrails' THEN 'Allow more delivery time here until lateness falls.'
        WHEN 'watch_acceleration' THEN 'Demand is climbing; recheck the forecast weekly.'
        WHEN 'monitor_volatility' THEN 'Hold some safety stock against the volatility of sales.'
        WHEN 'maintain_baseline' THEN 'Keep to the baseline plan for this lane.'
        WHEN 'review_promise_window' THEN 'This order may miss its date; check route and promise.'
        WHEN 'Escalate' THEN
            'Escalate this lane under ' || scenario || ', and have a fallback ready for that case.'
        WHEN 'Monitor' THEN
            'Monitor this lane under ' || scenario || ', and look out for early signs of that case.'
        WHEN 'Maintain' THEN
            'Maintain the current plan under ' || scenario || ', as it copes with that case.'
    END AS advice,
    cases, impact
FROM tallied
