-- uses: joined_lines
SELECT * EXCLUDE (order_status)
FROM joined_lines
WHERE order_status = 'delivered'
    AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
    AND customer_state IS NOT NULL
    AND seller_state IS NOT NULL
    AND price IS NOT NULL
    AND freight_value IS NOT NULL
