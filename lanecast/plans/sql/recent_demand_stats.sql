-- uses: demand_history
SELECT
    series_id,
    category,
    state_id,
    avg(units_sold) FILTER (days_after < 56) AS avg_recent_units,
    stddev_samp(units_sold) FILTER (days_after < 56) AS demand_volatility,
    avg(avg_price) AS avg_price,
    sum(revenue) FILTER (days_after < 56) AS recent_revenue_56d
FROM demand_history
GROUP BY 1, 2, 3
