-- uses: exported_values
WITH relations (child_table, parent_table, key_column) AS (VALUES
    ('order_items', 'market_orders', 'order_id'),
    ('order_items', 'sellers', 'seller_id'),
    ('order_items', 'products', 'product_id'),
    ('market_orders', 'market_customers', 'customer_id'),
    ('products', 'category_translation', 'product_category_name')
),
copies AS (SELECT table_name, column_name, given, count(*) AS n FROM exported_values GROUP BY ALL)
SELECT
    child_table,
    parent_table,
    count(*) AS child_rows,
    count(*) FILTER (c.given IS NULL) AS missing_keys,
    count(*) FILTER (c.given IS NOT NULL AND n IS NULL) AS unmatched,
    count(*) FILTER (n = 1) AS matched_once,
    count(*) FILTER (n > 1) AS multiplied,
    coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM relations
JOIN exported_values c ON c.table_name = child_table AND c.column_name = key_column
LEFT JOIN copies p
    ON p.table_name = parent_table AND p.column_name = key_column AND p.given = c.given
GROUP BY ALL
