SELECT
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(order_status, '') AS order_status,
    {time: order_purchase_timestamp} AS order_purchase_timestamp,
    {time: order_approved_at} AS order_approved_at,
    {time: order_delivered_carrier_date} AS order_delivered_carrier_date,
    {time: order_delivered_customer_date} AS order_delivered_customer_date,
    {time: order_estimated_delivery_date} AS order_estimated_delivery_date
FROM market_orders
