-- uses: held_out_orders
SELECT
    least(floor(delivery_risk_score / 10) * 10, 90)::INT AS score_from,
    count(*) AS orders,
    count(*) FILTER (late) AS late_orders,
    avg(p) AS predicted_late_rate,
    avg(late_delivery) AS observed_late_rate,
    avg(p - late_delivery) AS gap
FROM held_out_orders
GROUP BY 1
