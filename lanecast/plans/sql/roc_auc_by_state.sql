-- By the rank-sum formula, in which tied orders share their mean rank.
-- uses: held_out_orders
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY segment ORDER BY p)
            + (count(*) OVER (PARTITION BY segment, p) - 1) / 2 AS mean_rank
    FROM (SELECT unnest(['all', 'state:' || customer_state]) AS segment, p, late FROM held_out_orders)
)
SELECT
    segment,
    count(*) FILTER (late) AS positives,
    count(*) FILTER (NOT late) AS negatives,
    (sum(mean_rank) FILTER (late) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT * FROM ranked UNION ALL BY NAME SELECT 'all' AS segment)
GROUP BY 1
