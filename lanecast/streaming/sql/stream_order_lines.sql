-- uses: order_lines
SELECT
    order_id, order_item_id, product_id, seller_id, customer_state, seller_state,
    product_category_name_english, price, freight_value, late_delivery, purchase_date,
    promised_lead_days, approval_lag_hours, actual_delivery_days, delivery_slip_days, freight_ratio
FROM order_lines
