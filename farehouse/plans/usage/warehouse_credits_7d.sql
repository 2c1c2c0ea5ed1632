SELECT warehouse_name, round(sum(credits_used::DECIMAL(28, 9)), 2)::DOUBLE AS credits_used
FROM warehouse_metering
WHERE start_time >= DATE '2025-01-01' - 7
GROUP BY ALL
