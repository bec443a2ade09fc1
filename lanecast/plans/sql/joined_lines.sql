-- uses: typed_order_items, current_orders, product_dimension
SELECT
    i.*,
    o.order_status,
    o.order_purchase_timestamp,
    o.order_approved_at,
    o.order_delivered_customer_date,
    o.order_estimated_delivery_date,
    nullif(c.customer_state, '') AS customer_state,
    nullif(c.customer_city, '') AS customer_city,
    nullif(s.seller_state, '') AS seller_state,
    nullif(s.seller_city, '') AS seller_city,
    coalesce(p.product_category_name_english, 'unknown') AS product_category_name_english,
    p.product_weight_g,
    p.volume_cm3
FROM typed_order_items i
JOIN current_orders o ON o.order_id = i.order_id
LEFT JOIN market_customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN product_dimension p ON p.product_id = i.product_id
