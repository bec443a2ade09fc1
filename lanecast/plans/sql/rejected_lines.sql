-- uses: typed_order_items, typed_orders, joined_lines
WITH judged AS (
    SELECT
        order_id, order_item_id, product_id, seller_id, price, freight_value,
        CASE
            WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
            WHEN order_delivered_customer_date IS NULL THEN 'no_delivery_time'
            WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate'
            WHEN customer_state IS NULL THEN 'no_customer_state'
            WHEN seller_state IS NULL THEN 'no_seller_state'
            WHEN price IS NULL THEN 'no_price'
            WHEN freight_value IS NULL THEN 'no_freight'
        END AS reason
    FROM joined_lines
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT *, 'no_order' FROM typed_order_items ANTI JOIN typed_orders USING (order_id)
