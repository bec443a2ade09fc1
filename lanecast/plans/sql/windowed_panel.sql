-- The panel with its lags and windows, and each day's distance from both of its ends.
-- uses: demand_panel
SELECT
    *,
    CASE WHEN days_before >= 28 THEN rolling_freight_28 / greatest(rolling_revenue_28, 1) END
        AS freight_ratio_28
FROM (
    SELECT
        *,
        date - min(date) OVER () AS days_before,
        max(date) OVER () - date AS days_after,
        lag(units_sold, 7) OVER w AS lag_7,
        lag(units_sold, 14) OVER w AS lag_14,
        lag(units_sold, 28) OVER w AS lag_28,
        if(count(*) OVER w7 = 7, avg(units_sold) OVER w7, NULL) AS rolling_mean_7,
        if(count(*) OVER w28 = 28, avg(units_sold) OVER w28, NULL) AS rolling_mean_28,
        if(count(*) OVER w28 = 28, stddev_samp(units_sold) OVER w28, NULL) AS rolling_std_28,
        if(count(*) OVER w28 = 28, sum(revenue) OVER w28, NULL) AS rolling_revenue_28,
        if(count(*) OVER w28 = 28, sum(freight_value) OVER w28, NULL) AS rolling_freight_28
    FROM demand_panel
    WINDOW
        w AS (PARTITION BY series_id ORDER BY date),
        w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        w28 AS (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
