SELECT service_type, round(sum(credits_used::DECIMAL(28, 9)), 3)::DOUBLE AS credits
FROM service_metering
WHERE start_time >= DATE '2025-01-01' - 14
GROUP BY ALL
