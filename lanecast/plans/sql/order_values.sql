-- One row per order and coded column.
-- uses: order_rollup
SELECT order_id, column_name, value
FROM order_rollup
UNPIVOT (value FOR column_name IN (customer_state, seller_state, product_category_name_english))
