-- uses: demand_metrics
SELECT model, metric, value FROM demand_metrics
