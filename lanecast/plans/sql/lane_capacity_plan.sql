-- uses: demand_panel
WITH RECURSIVE days AS (
    SELECT
        *,
        max(date) OVER () - date AS days_after,
        list(units_sold::DOUBLE) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS known,
        sum(units_sold) OVER (w ROWS BETWEEN 1 FOLLOWING AND 28 FOLLOWING) AS sold_next
    FROM demand_panel
    WINDOW w AS (PARTITION BY series_id ORDER BY date)
), steps AS (
    SELECT DISTINCT known, known AS units FROM days WHERE len(known) = 28
    UNION ALL
    SELECT known, list_append(units, {blend: units}) FROM steps WHERE len(units) < 56
), outlooks AS (
    SELECT known, list_sum(units[29:]) AS outlook FROM steps WHERE len(units) = 56
)
SELECT
    series_id,
    category,
    state_id,
    count(*) FILTER (days_after >= 28) AS origins,
    max(outlook) FILTER (days_after = 0) AS expected_units,
    greatest(quantile_cont(sold_next - outlook, 0.95) FILTER (days_after >= 28), 0) AS safety_units,
    expected_units + safety_units AS reserve_units
FROM days
JOIN outlooks USING (known)
GROUP BY 1, 2, 3
HAVING origins > 0
