WITH $from_exports,
header_columns AS (
    SELECT file_id, generate_subscripts(header_fields, 1) AS position,
        unnest(header_fields) AS column_name
    FROM headers
),
cells AS (
    SELECT *,
        regexp_full_match(cell, '\s*[+-]?\d+\s*') AS is_integer,
        try_cast(cell[:10] AS DATE) IS NOT NULL AS has_day
    FROM (
        SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell
        FROM records
        WHERE line_text != header
    )
    WHERE cell IS NOT NULL
)
SELECT file_id, position::INTEGER AS position, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(is_integer AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_integer AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(try_cast(cell AS DOUBLE) IS NOT NULL) THEN 'double'
        WHEN bool_and(has_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(has_day AND regexp_full_match(
            cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM header_columns LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, position, column_name
