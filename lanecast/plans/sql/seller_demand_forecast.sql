-- uses: order_lines
WITH RECURSIVE last_days AS (
    SELECT seller_id, (SELECT max(purchase_date) FROM order_lines) - unnest(range(28))::INTEGER AS date
    FROM (SELECT DISTINCT seller_id FROM order_lines)
),
sold AS (
    SELECT d.seller_id, date, count(order_item_id)::DOUBLE AS units
    FROM last_days d
    LEFT JOIN order_lines l ON l.seller_id = d.seller_id AND purchase_date = date
    GROUP BY 1, 2
),
steps AS (
    SELECT seller_id, 0 AS step, max(date) AS date, list(units ORDER BY date) AS units
    FROM sold
    GROUP BY 1
    UNION ALL
    SELECT seller_id, step + 1, date + 1, list_append(units, {blend: units})
    FROM steps
    WHERE step < 28
)
SELECT seller_id, date, {round2: units[-1]} AS forecast_units FROM steps WHERE step > 0
