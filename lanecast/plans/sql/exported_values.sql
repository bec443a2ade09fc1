-- One row per exported row and used column: its text, and what the text is read as.
WITH cells AS (
    SELECT 'market_orders' AS table_name, column_name, given
    FROM market_orders UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', column_name, given
    FROM order_items UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market_customers', column_name, given
    FROM market_customers UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sellers', column_name, given
    FROM sellers UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', column_name, given
    FROM products UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'category_translation', column_name, given
    FROM category_translation UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(*)))
),
used AS (
    SELECT
        *,
        {number: given} AS as_number,
        CASE
            WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'time'
            WHEN regexp_matches(column_name, '(price|_value|_g|_cm)$') THEN 'number'
            WHEN column_name = 'order_item_id' THEN 'integer'
            ELSE 'text'
        END AS kind
    FROM cells
    WHERE column_name NOT IN ('shipping_limit_date', 'customer_unique_id')
        AND column_name NOT LIKE '%zip_code_prefix'
)
SELECT
    table_name,
    column_name,
    kind,
    nullif(given, '') AS given,
    CASE
        WHEN kind = 'text' THEN nullif(given, '')
        WHEN kind = 'time' THEN ({time: given})::VARCHAR
        WHEN kind = 'number' THEN (as_number + 0.0)::VARCHAR
        WHEN as_number = floor(as_number) THEN try_cast(as_number AS INTEGER)::VARCHAR
    END AS read_as
FROM used
