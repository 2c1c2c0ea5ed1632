WITH seen AS (
    SELECT file_name, lower(key) AS field, count(DISTINCT record_no) AS records,
           string_agg(DISTINCT key, ',' ORDER BY key) AS spellings
    FROM record_objects, json_each(object)
    GROUP BY ALL
), trip_columns AS (
    SELECT list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (source_file, staged_at) FROM raw_trips)
), expected AS (
    SELECT file_name, count(object) AS objects, unnest((FROM trip_columns)) AS field
    FROM record_objects
    GROUP BY file_name
)
SELECT file_name, field, coalesce(records, 0) AS records, spellings,
       CASE WHEN objects IS NULL THEN 'extra'
            WHEN records IS NULL THEN 'missing'
            WHEN records = objects THEN 'complete'
            ELSE 'partial' END AS status
FROM expected
FULL JOIN seen USING (file_name, field)
