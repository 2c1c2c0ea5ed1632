WITH runs AS (
    SELECT account_id, warehouse_name, query_id, unnest([30, 60, 120, 300, 600]) AS timeout,
           epoch_us(start_time) AS wakes,
           wakes + greatest(total_elapsed_time, 0) * 1000 AS ends
    FROM query_history
    WHERE warehouse_name IS NOT NULL
), judged AS (
    SELECT *, ends + timeout * 1000000::BIGINT AS sleeps, max(ends + timeout * 1000000::BIGINT) OVER (
        PARTITION BY account_id, warehouse_name, timeout ORDER BY wakes, query_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS awake_until
    FROM runs
)
SELECT account_id, warehouse_name, timeout AS suspend_after_seconds,
       count(*) FILTER (awake_until IS NULL OR wakes > awake_until) AS resumes,
       sum(greatest(sleeps - greatest(wakes, awake_until), 0)) / 3600e6 AS awake_hours
FROM judged
GROUP BY ALL
