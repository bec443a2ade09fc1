-- uses: delivery_feature_matrix
WITH numbers AS (
    SELECT split, COLUMNS(* EXCLUDE (order_id, late_delivery, split))::DOUBLE
    FROM delivery_feature_matrix
)
SELECT
    feature,
    avg(x) FILTER (split = 'train') AS train_mean,
    stddev_samp(x) FILTER (split = 'train') AS train_deviation,
    avg(x) FILTER (split = 'validation') AS validation_mean,
    if(train_deviation > 1e-9, (validation_mean - train_mean) / train_deviation, NULL) AS shift
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE split) INTO NAME feature VALUE x)
GROUP BY feature
