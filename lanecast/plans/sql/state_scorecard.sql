-- uses: scored_orders
SELECT *, row_number() OVER (ORDER BY avg_delivery_risk_score DESC, customer_state) AS position
FROM (
    SELECT
        customer_state,
        count(DISTINCT order_id) AS orders,
        {round2: avg(delivery_risk_score)} AS avg_delivery_risk_score,
        {round4: avg(late_delivery)} AS late_delivery_rate,
        {round2: sum(total_price)} AS total_revenue,
        {round2: avg(total_freight)} AS avg_freight
    FROM scored_orders
    GROUP BY 1
)
