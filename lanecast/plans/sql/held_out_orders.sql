-- uses: scored_orders
SELECT *, late_delivery_probability AS p, late_delivery = 1 AS late
FROM scored_orders
WHERE split = 'validation'
