-- uses: order_rollup
SELECT
    customer_state,
    count(*) AS orders,
    count(*) FILTER (late_delivery = 1) AS late_orders,
    {round4: avg(late_delivery)} AS late_delivery_rate,
    {round2: sum(total_price)} AS total_revenue
FROM order_rollup
GROUP BY 1
