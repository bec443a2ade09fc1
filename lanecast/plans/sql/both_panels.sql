-- The gap-free panel of all series, and that of the leading ones, each on its own calendar.
-- uses: daily_demand, top_series
WITH sales AS (
    SELECT 'all' AS panel, * FROM daily_demand
    UNION ALL
    SELECT 'leading', * FROM daily_demand SEMI JOIN top_series USING (series_id)
),
calendar AS (
    SELECT panel, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales
    GROUP BY panel
)
SELECT
    panel, series_id, date, s.category, s.state_id,
    coalesce(units_sold, 0) AS units_sold,
    coalesce(revenue, 0) AS revenue,
    coalesce(freight_value, 0) AS freight_value,
    greatest(0, coalesce(
        last_value(avg_price IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
        first_value(avg_price IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )) AS avg_price
FROM (SELECT DISTINCT panel, series_id, category, state_id FROM sales) s
JOIN calendar USING (panel)
LEFT JOIN sales USING (panel, series_id, date)
WINDOW w AS (PARTITION BY panel, series_id ORDER BY date)
