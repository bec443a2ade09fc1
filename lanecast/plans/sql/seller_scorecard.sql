-- uses: scored_orders
SELECT
    *,
    row_number() OVER (ORDER BY avg_delivery_risk_score DESC, seller_id, seller_state, seller_city)
        AS position
FROM (
    SELECT
        seller_id,
        seller_state,
        seller_city,
        count(DISTINCT order_id) AS orders,
        {round2: avg(delivery_risk_score)} AS avg_delivery_risk_score,
        {round4: avg(late_delivery)} AS late_delivery_rate,
        {round2: sum(total_price)} AS total_revenue,
        {round2: sum(total_freight)} AS total_freight
    FROM scored_orders
    WHERE seller_city IS NOT NULL
    GROUP BY 1, 2, 3
)
WHERE orders >= 8
