-- uses: seller_scorecard
SELECT
    seller_state,
    seller_city,
    count(*) AS seller_count,
    sum(s.orders)::BIGINT AS orders,
    weighted_avg(avg_delivery_risk_score, s.orders) AS avg_delivery_risk_score,
    weighted_avg(late_delivery_rate, s.orders) AS late_delivery_rate,
    sum(total_revenue) AS total_revenue
FROM seller_scorecard s
GROUP BY 1, 2
