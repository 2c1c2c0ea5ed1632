WITH spend AS (
    SELECT account_id, date_trunc('month', start_time)::DATE AS month, start_time,
           sum(credits_used::DECIMAL(28, 9)) OVER (PARTITION BY account_id, month ORDER BY start_time) AS so_far
    FROM warehouse_metering
), levels (level_pct, action) AS (
    VALUES (50, 'NOTIFY'), (80, 'NOTIFY'), (100, 'SUSPEND'), (105, 'SUSPEND_IMMEDIATE')
)
SELECT account_id, month, level_pct, action, min(start_time) AS reached_at,
       arg_min(so_far, start_time)::DOUBLE AS credits_so_far
FROM spend
JOIN levels ON so_far >= level_pct
GROUP BY ALL
