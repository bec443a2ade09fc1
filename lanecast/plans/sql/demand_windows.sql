-- uses: windowed_panel
SELECT
    series_id, date, units_sold, lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_28,
    rolling_std_28, rolling_revenue_28, rolling_freight_28, freight_ratio_28
FROM windowed_panel
