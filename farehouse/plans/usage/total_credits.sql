SELECT round(sum(credits_used::DECIMAL(28, 9)), 2)::DOUBLE AS total_credits_used FROM warehouse_metering
