WITH counted AS (
    SELECT column_name, value, count(*) AS cells
    FROM bronze_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name,
    coalesce(sum(cells) FILTER (value IS NULL), 0)::BIGINT AS null_cells,
    count(value) AS distinct_values,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY cells DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE bronze_lines)) LEFT JOIN counted USING (column_name)
GROUP BY column_name
