SELECT file_name,
       count(DISTINCT record_no) AS records,
       count(DISTINCT record_no) FILTER (not_an_object OR is_bad) AS bad_records,
       min(record_no) FILTER (not_an_object OR is_bad) AS first_bad_record,
       CASE WHEN bad_records = 0 THEN 'LOADED' ELSE 'FAILED' END AS status,
       CASE WHEN bad_records = 0 THEN records ELSE 0 END AS rows_loaded
FROM record_values
GROUP BY file_name
