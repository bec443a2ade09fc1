-- uses: recursive_forecast
SELECT date, category, {round2: sum(forecast_units)} AS forecast_units
FROM recursive_forecast
WHERE category IN (
    SELECT category
    FROM recursive_forecast
    GROUP BY 1
    ORDER BY {round2: sum(forecast_units)} DESC, category
    LIMIT 6
)
GROUP BY 1, 2
