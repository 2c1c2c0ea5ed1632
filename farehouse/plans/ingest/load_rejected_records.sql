SELECT file_name, record_no,
       CASE WHEN not_an_object THEN 'not_an_object' ELSE 'bad_value' END AS reason,
       string_agg(name, ',' ORDER BY name) FILTER (is_bad) AS bad_columns,
       payload
FROM record_values
WHERE not_an_object OR is_bad
GROUP BY ALL
