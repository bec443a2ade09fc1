-- The order fact with the baseline's risk.
-- uses: order_rollup, chronological_split
WITH labelled AS (SELECT r.*, split FROM order_rollup r JOIN chronological_split USING (order_id)),
training AS (SELECT * FROM labelled WHERE split = 'train'),
by_state AS (SELECT customer_state, avg(actual_delivery_days) AS mean_days FROM training GROUP BY 1),
usual AS (
    SELECT
        labelled.*,
        greatest(coalesce(mean_days, (SELECT avg(actual_delivery_days) FROM training), 1), 1)
            AS usual_days
    FROM labelled
    LEFT JOIN by_state USING (customer_state)
)
SELECT
    *,
    1 / (1 + pow(promised_lead_days / usual_days, 5)) AS late_delivery_probability,
    {round1: 100 * late_delivery_probability} AS delivery_risk_score,
    CASE
        WHEN delivery_risk_score <= 33 THEN 'Low'
        WHEN delivery_risk_score <= 66 THEN 'Medium'
        ELSE 'High'
    END AS risk_level
FROM usual
