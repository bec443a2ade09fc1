-- uses: windowed_panel
WITH RECURSIVE steps AS (
    SELECT series_id, 0 AS step, max(date) AS date, list(units_sold::DOUBLE ORDER BY date) AS units
    FROM windowed_panel
    WHERE days_after BETWEEN 28 AND 55
    GROUP BY 1
    HAVING count(*) = 28
    UNION ALL
    SELECT series_id, step + 1, date + 1, list_append(units, {blend: units})
    FROM steps
    WHERE step < 28
)
SELECT
    step AS horizon_day,
    date,
    count(*) AS series_count,
    sum(units_sold)::BIGINT AS actual_units,
    sum(units[-1]) AS forecast_units,
    avg(abs(units_sold - units[-1])) AS mae,
    avg(abs(greatest(units_sold, 1) - units[-1]) / greatest(units_sold, 1)) AS mape
FROM steps
JOIN windowed_panel USING (series_id, date)
WHERE step > 0
GROUP BY 1, 2
