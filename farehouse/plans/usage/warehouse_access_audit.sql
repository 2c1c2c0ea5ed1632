SELECT account_id, role_name, warehouse_name,
       count(*) AS statements, min(start_time) AS first_at, max(start_time) AS last_at
FROM query_history
WHERE warehouse_name IS NOT NULL
  AND warehouse_name IS DISTINCT FROM CASE role_name
      WHEN 'ACCOUNTADMIN' THEN warehouse_name WHEN 'DATA_ENGINEER' THEN 'TRANSFORM_WH' WHEN 'ANALYST' THEN 'BI_WH' END
GROUP BY ALL
