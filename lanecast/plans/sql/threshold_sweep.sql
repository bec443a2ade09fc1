-- uses: held_out_orders
WITH thresholds AS (
    SELECT step::INTEGER AS step, 0.05::DOUBLE + 0.01::DOUBLE * step AS threshold
    FROM range(51) AS steps (step)
),
counts AS (
    SELECT
        *,
        (SELECT count(*) FROM held_out_orders WHERE late AND p >= threshold) AS true_positives,
        (SELECT count(*) FROM held_out_orders WHERE NOT late AND p >= threshold) AS false_positives,
        (SELECT count(*) FROM held_out_orders WHERE late AND p < threshold) AS false_negatives,
        (SELECT count(*) FROM held_out_orders WHERE NOT late AND p < threshold) AS true_negatives
    FROM thresholds
),
quality AS (
    SELECT
        *,
        coalesce(
            2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0
        ) AS f1,
        (true_positives + true_negatives) / nullif((SELECT count(*) FROM held_out_orders), 0)
            AS accuracy
    FROM counts
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, step) = 1 AS is_best FROM quality
