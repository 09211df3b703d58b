WITH $from_exports,
counts AS (
    SELECT file_id, count(*) AS records,
        count(*) FILTER (len(fields) < len(names)) AS short_records,
        count(*) FILTER (len(fields) > len(names)) AS long_records
    FROM records
    GROUP BY file_id
),
kept AS (SELECT file_id, count(*) AS clean_lines FROM silver GROUP BY file_id)
SELECT file_id, len(missing_columns) = 0 AS accepted, missing_columns,
    coalesce(records, 0) AS records,
    coalesce(short_records, 0) AS short_records,
    coalesce(long_records, 0) AS long_records,
    if(accepted, coalesce(clean_lines, 0), NULL) AS clean_lines
FROM headers LEFT JOIN counts USING (file_id) LEFT JOIN kept USING (file_id)
