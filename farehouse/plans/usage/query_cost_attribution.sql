WITH metered AS (
    SELECT account_id, warehouse_name, date_trunc('hour', start_time) AS hour, sum(coalesce(credits_used, 0)) AS credits
    FROM warehouse_metering
    GROUP BY ALL
), statements AS (
    SELECT *, start_time + to_milliseconds(total_elapsed_time) AS end_time
    FROM query_history
    WHERE total_elapsed_time > 0
), shares AS (
    SELECT m.*, role_name, query_id IS NULL AS is_idle,
           epoch_us(least(end_time, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(start_time, hour)) AS micros,
           micros / sum(micros) OVER (PARTITION BY m.account_id, m.warehouse_name, hour) AS share
    FROM metered m
    LEFT JOIN statements s
           ON s.account_id = m.account_id AND s.warehouse_name = m.warehouse_name
          AND start_time < hour + INTERVAL 1 HOUR AND end_time > hour
)
SELECT account_id, warehouse_name, role_name, is_idle, sum(credits * share) AS credits
FROM shares
GROUP BY ALL
