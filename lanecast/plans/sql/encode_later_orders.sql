-- uses: order_values, chronological_split
WITH labelled AS (SELECT * FROM order_values JOIN chronological_split USING (order_id)),
known AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
    FROM (SELECT DISTINCT column_name, value FROM labelled WHERE split = 'train')
)
SELECT
    order_id,
    coalesce(max(code) FILTER (column_name = 'customer_state'), -1) AS customer_state_code,
    coalesce(max(code) FILTER (column_name = 'seller_state'), -1) AS seller_state_code,
    coalesce(max(code) FILTER (column_name = 'product_category_name_english'), -1)
        AS product_category_name_english_code
FROM labelled
LEFT JOIN known USING (column_name, value)
WHERE split = 'validation'
GROUP BY order_id
