-- uses: demand_history
WITH held_out AS (
    SELECT
        units_sold AS y,
        greatest(0, 0.5 * rolling_mean_28 + 0.3 * rolling_mean_7 + 0.2 * lag_7::DOUBLE) AS p
    FROM demand_history
    WHERE days_after < 28
)
SELECT 'Demand Forecast' AS model, metric, value, position
FROM (VALUES
    (1, 'MAE', (SELECT {round3: avg(abs(y - p))} FROM held_out)),
    (2, 'MAPE', (SELECT {round4: avg(abs(greatest(y, 1) - p) / greatest(y, 1))} FROM held_out)),
    (3, 'Training Rows', (SELECT count(*) FROM demand_history WHERE days_after >= 28)),
    (4, 'Validation Rows', (SELECT count(*) FROM held_out)),
    (5, 'Series Modeled', (SELECT count(DISTINCT series_id) FROM demand_history))
) AS figures (position, metric, value)
