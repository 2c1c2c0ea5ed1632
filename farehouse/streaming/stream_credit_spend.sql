SELECT account_id, date_trunc('month', start_time)::DATE AS month,
       coalesce(sum(credits_used::DECIMAL(28, 9)), 0)::DOUBLE AS credits, max(start_time) AS last_hour,
       CASE WHEN credits >= 105 THEN 'SUSPEND_IMMEDIATE'
            WHEN credits >= 100 THEN 'SUSPEND'
            WHEN credits >= 80 THEN 'NOTIFY_80'
            WHEN credits >= 50 THEN 'NOTIFY_50'
            ELSE 'OK' END AS status
FROM warehouse_metering
GROUP BY account_id, month
