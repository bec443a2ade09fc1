-- uses: roc_auc_by_state, average_precision_by_category, threshold_sweep, scored_orders
SELECT 'Late Delivery Risk' AS model, metric, {round4: value} AS value, position
FROM (VALUES
    (1, 'ROC AUC', (SELECT roc_auc FROM roc_auc_by_state WHERE segment = 'all')),
    (2, 'Average Precision',
        (SELECT average_precision FROM average_precision_by_category WHERE segment = 'all')),
    (3, 'F1', (SELECT f1 FROM threshold_sweep WHERE is_best)),
    (4, 'F1 Threshold', (SELECT {round3: threshold} FROM threshold_sweep WHERE is_best)),
    (5, 'Accuracy', (SELECT accuracy FROM threshold_sweep WHERE is_best)),
    (6, 'Training Rows', (SELECT count(*) FROM scored_orders WHERE split = 'train')),
    (7, 'Validation Rows', (SELECT count(*) FROM scored_orders WHERE split = 'validation')),
    (8, 'Late Delivery Rate', (SELECT avg(late_delivery) FROM scored_orders))
) AS figures (position, metric, value)
