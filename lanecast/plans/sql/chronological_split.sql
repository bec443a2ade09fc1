-- uses: order_rollup
SELECT
    * EXCLUDE (n),
    CASE WHEN position <= 78 * n // 100 THEN 'train' ELSE 'validation' END AS split
FROM (
    SELECT
        order_id,
        order_purchase_timestamp,
        row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS position,
        count(*) OVER () AS n
    FROM order_rollup
)
