-- uses: demand_history
SELECT date, category, sum(units_sold)::BIGINT AS units_sold
FROM demand_history
GROUP BY 1, 2
ORDER BY date DESC, category DESC
LIMIT 1095
