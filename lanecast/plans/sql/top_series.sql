-- uses: daily_demand
SELECT *, row_number() OVER (ORDER BY recent_units DESC, recent_revenue DESC, series_id) AS position
FROM (
    SELECT
        series_id,
        category,
        state_id,
        sum(units_sold)::BIGINT AS recent_units,
        {round2: sum(revenue)} AS recent_revenue
    FROM daily_demand
    WHERE date >= (SELECT max(date) FROM daily_demand) - 180
    GROUP BY 1, 2, 3
)
QUALIFY position <= 72
