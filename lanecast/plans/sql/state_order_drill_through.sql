-- uses: scored_orders, state_scorecard
SELECT
    order_id, customer_state, late_delivery_probability, delivery_risk_score, risk_level,
    s.orders AS state_orders,
    avg_delivery_risk_score AS state_risk_score,
    late_delivery_rate AS state_late_rate,
    row_number() OVER (PARTITION BY customer_state ORDER BY late_delivery_probability DESC, order_id)
        AS position_in_state
FROM scored_orders
JOIN state_scorecard s USING (customer_state)
