-- uses: held_out_orders
WITH ranked AS (
    SELECT *, avg(late::INTEGER) OVER (PARTITION BY segment ORDER BY p DESC) AS precision_here
    FROM (
        SELECT unnest(['all', 'category:' || product_category_name_english]) AS segment, p, late
        FROM held_out_orders
    )
)
SELECT
    segment,
    count(late) AS orders,
    count(*) FILTER (late) AS positives,
    avg(precision_here) FILTER (late) AS average_precision
FROM (SELECT * FROM ranked UNION ALL BY NAME SELECT 'all' AS segment)
GROUP BY 1
