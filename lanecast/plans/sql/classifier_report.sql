-- uses: delivery_metrics
SELECT model, metric, value FROM delivery_metrics
