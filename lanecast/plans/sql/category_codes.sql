-- uses: order_values
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM (SELECT DISTINCT column_name, value FROM order_values)
