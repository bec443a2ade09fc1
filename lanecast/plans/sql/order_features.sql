-- uses: order_rollup
SELECT
    order_id,
    total_freight / greatest(total_price, 1) AS freight_ratio,
    CASE WHEN total_price > -1 THEN ln(1 + total_price) END AS price_log,
    CASE WHEN total_freight > -1 THEN ln(1 + total_freight) END AS freight_log,
    month(order_purchase_timestamp)::INTEGER AS purchase_month,
    (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_day_of_week,
    hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
    (isodow(order_purchase_timestamp) IN (6, 7))::INTEGER AS is_weekend_purchase,
    (seller_state <> customer_state)::INTEGER AS is_cross_state,
    coalesce(approval_lag_hours, (SELECT median(approval_lag_hours) FROM order_rollup))
        AS approval_lag_hours
FROM order_rollup
