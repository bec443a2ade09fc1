-- uses: demand_history
SELECT
    series_id,
    date,
    if(isfinite(avg_price), avg_price, 0) AS avg_price,
    (isodow(date) - 1)::INTEGER AS day_of_week,
    month(date)::INTEGER AS month,
    dayofyear(date)::INTEGER AS day_of_year,
    (isodow(date) IN (6, 7))::INTEGER AS is_weekend,
    days_before::INTEGER AS series_age_days,
    lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_28, rolling_std_28,
    if(isfinite(rolling_revenue_28), rolling_revenue_28, 0) AS rolling_revenue_28,
    if(isfinite(rolling_freight_28), rolling_freight_28, 0) AS rolling_freight_28,
    if(isfinite(freight_ratio_28), freight_ratio_28, 0) AS freight_ratio_28,
    (dense_rank() OVER (ORDER BY series_id) - 1)::INTEGER AS series_id_code,
    (dense_rank() OVER (ORDER BY category) - 1)::INTEGER AS category_code,
    (dense_rank() OVER (ORDER BY state_id) - 1)::INTEGER AS state_id_code,
    units_sold,
    if(days_after < 28, 'validation', 'train') AS split
FROM demand_history
