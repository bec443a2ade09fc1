-- uses: order_lines
SELECT
    product_category_name_english || '::' || customer_state AS series_id,
    purchase_date AS date,
    product_category_name_english AS category,
    customer_state AS state_id,
    count(order_item_id) AS units_sold,
    sum(price) AS revenue,
    sum(freight_value) AS freight_value,
    avg(price) AS avg_price
FROM order_lines
GROUP BY 1, 2, 3, 4
