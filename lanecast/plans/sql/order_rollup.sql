-- uses: order_lines
WITH ranked AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS LAST, seller_id) AS r
    FROM order_lines
)
SELECT
    order_id,
    {first: order_purchase_timestamp} AS order_purchase_timestamp,
    {first: order_approved_at} AS order_approved_at,
    {first: order_delivered_customer_date} AS order_delivered_customer_date,
    {first: order_estimated_delivery_date} AS order_estimated_delivery_date,
    {first: customer_state} AS customer_state,
    {first: customer_city} AS customer_city,
    {first: seller_id} AS seller_id,
    {first: seller_state} AS seller_state,
    {first: seller_city} AS seller_city,
    first(product_category_name_english ORDER BY frequency DESC, product_category_name_english)
        AS product_category_name_english,
    max(order_item_id) AS item_count,
    sum(price) AS total_price,
    sum(freight_value) AS total_freight,
    avg(price) AS avg_item_price,
    avg(product_weight_g) AS product_weight_g,
    avg(volume_cm3) AS volume_cm3,
    max(late_delivery) AS late_delivery,
    {first: promised_lead_days} AS promised_lead_days,
    {first: approval_lag_hours} AS approval_lag_hours,
    {first: actual_delivery_days} AS actual_delivery_days,
    {first: delivery_slip_days} AS delivery_slip_days
FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, product_category_name_english) AS frequency
    FROM ranked
)
GROUP BY order_id
