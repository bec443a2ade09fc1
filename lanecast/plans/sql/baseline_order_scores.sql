-- uses: scored_orders
SELECT
    order_id, customer_state, promised_lead_days, usual_days, late_delivery, split,
    late_delivery_probability, delivery_risk_score, risk_level
FROM scored_orders
