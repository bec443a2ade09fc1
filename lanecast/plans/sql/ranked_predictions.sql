-- uses: scored_orders
SELECT
    order_id, customer_state, seller_state, seller_city, product_category_name_english,
    total_price, total_freight, promised_lead_days, actual_delivery_days, delivery_slip_days,
    late_delivery, late_delivery_probability, delivery_risk_score, risk_level,
    order_purchase_timestamp::DATE AS order_purchase_date,
    row_number() OVER (ORDER BY delivery_risk_score DESC, order_id) AS position
FROM scored_orders
