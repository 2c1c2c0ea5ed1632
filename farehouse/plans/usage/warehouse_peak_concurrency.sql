WITH runs AS (
    SELECT *, start_time + to_milliseconds(total_elapsed_time) AS end_time
    FROM query_history
    WHERE warehouse_name IS NOT NULL AND total_elapsed_time > 0
), steps AS (
    SELECT account_id, warehouse_name, start_time AS moment, 1 AS step FROM runs
    UNION ALL
    SELECT account_id, warehouse_name, end_time, -1 FROM runs
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY account_id, warehouse_name ORDER BY moment)::BIGINT AS running FROM steps
)
SELECT account_id, warehouse_name, running AS peak_statements, moment AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY account_id, warehouse_name ORDER BY running DESC, moment) = 1
