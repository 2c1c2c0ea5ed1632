SELECT row_number() OVER (ORDER BY total_elapsed_time DESC NULLS LAST, query_id)::INTEGER AS position,
       query_id, query_text[:60] AS query_snippet, warehouse_name,
       round(total_elapsed_time / 100) / 10 AS seconds,
       round(bytes_scanned / 1048576 * 10) / 10 AS mb_scanned
FROM query_history
WHERE start_time >= DATE '2025-01-01' - 7 AND warehouse_name IN ('LOAD_WH', 'TRANSFORM_WH', 'BI_WH')
QUALIFY position <= 10
