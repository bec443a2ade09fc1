-- uses: recursive_forecast, recent_demand_stats, state_scorecard
WITH totals AS (
    SELECT
        series_id, category, store_id, state_id,
        {round2: sum(forecast_units)} AS forecast_units_28d,
        {round2: sum(forecast_revenue)} AS forecast_revenue_28d,
        {round2: sum(forecast_freight)} AS forecast_freight_28d
    FROM recursive_forecast
    GROUP BY 1, 2, 3, 4
)
SELECT
    t.*,
    avg_recent_units, demand_volatility, avg_price, recent_revenue_56d, customer_state,
    coalesce(avg_delivery_risk_score, (SELECT avg(avg_delivery_risk_score) FROM state_scorecard))
        AS avg_delivery_risk_score,
    coalesce(late_delivery_rate, (SELECT avg(late_delivery_rate) FROM state_scorecard))
        AS late_delivery_rate
FROM totals t
LEFT JOIN recent_demand_stats USING (series_id)
LEFT JOIN state_scorecard ON customer_state = t.state_id
