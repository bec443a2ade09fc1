-- uses: demand_history
WITH priced AS (
    SELECT
        *,
        coalesce(
            last_value(nullif(avg_price, 0) IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
            first_value(nullif(avg_price, 0) IGNORE NULLS)
                OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        ) AS real_price
    FROM demand_history
    WINDOW w AS (PARTITION BY series_id ORDER BY date)
)
SELECT
    series_id,
    category,
    state_id,
    min(date) AS first_date,
    max(date) AS last_date,
    list(units_sold::DOUBLE ORDER BY date) FILTER (days_after < 28) AS units,
    list(revenue ORDER BY date) FILTER (days_after < 28) AS revenues,
    list(freight_value ORDER BY date) FILTER (days_after < 28) AS freights,
    coalesce(median(real_price), 1) AS price,
    avg(if(isfinite(freight_ratio_28), freight_ratio_28, 0)) FILTER (days_after < 90)
        AS freight_ratio
FROM priced
GROUP BY 1, 2, 3
HAVING count(*) >= 28
