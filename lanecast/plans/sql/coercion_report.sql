-- uses: exported_values
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (given IS NULL) AS missing,
    count(*) FILTER (given IS NOT NULL AND read_as IS NULL) AS malformed,
    count(read_as) AS parsed
FROM exported_values
WHERE kind <> 'text'
GROUP BY ALL
