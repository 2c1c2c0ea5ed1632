-- One row per staged record and trip column: the text found for it, and whether that fits the column.
WITH trip_columns AS (
    SELECT column_name AS name, column_type AS type
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, staged_at) FROM raw_trips)
), fields AS (
    SELECT file_name, record_no, lower(key) AS name, any_value(value ->> '$') AS text
    FROM record_objects, json_each(object)
    GROUP BY ALL
), wanted AS (
    SELECT *, unnest((SELECT list(c) FROM trip_columns c), recursive := true) FROM record_objects
)
SELECT file_name, record_no, payload, name, text,
       object IS NULL AS not_an_object,
       text IS NOT NULL AND type <> 'VARCHAR' AND NOT coalesce(
           regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND CASE type
               WHEN 'DOUBLE' THEN isfinite(try_cast(text AS DOUBLE))
               WHEN 'BIGINT' THEN try_cast(text AS BIGINT) IS NOT NULL
               ELSE try_cast(text AS BIGINT) BETWEEN epoch_us(DATE '0001-01-01') AND epoch_us(DATE '10000-01-01') - 1
           END, false) AS is_bad
FROM wanted
LEFT JOIN fields USING (file_name, record_no, name)
