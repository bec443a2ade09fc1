-- uses: exported_values
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(read_as) AS filled,
    count(DISTINCT read_as) AS distinct_values,
    CASE WHEN kind = 'text' THEN coalesce(sum(length(read_as)), 0)::BIGINT END AS text_length
FROM exported_values
GROUP BY table_name, column_name, kind
