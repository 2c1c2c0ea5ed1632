WITH runs AS (
    SELECT *, greatest(total_elapsed_time, 0) AS ms, start_time + to_milliseconds(ms) AS end_time
    FROM query_history
    WHERE warehouse_name IS NOT NULL
), judged AS (
    SELECT *, start_time - INTERVAL 60 SECONDS > max(end_time) OVER (
        PARTITION BY account_id, warehouse_name ORDER BY start_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS wakes
    FROM runs
), numbered AS (
    SELECT *, count(*) FILTER (wakes) OVER (PARTITION BY account_id, warehouse_name ORDER BY start_time) AS period
    FROM judged
)
SELECT account_id, warehouse_name, min(start_time) AS period_start, max(end_time) AS period_end,
       count(*) AS statements, sum(ms)::BIGINT AS elapsed_ms
FROM numbered
GROUP BY account_id, warehouse_name, period
