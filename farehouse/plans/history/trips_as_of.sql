SELECT trip_id, pickup_zone_id, payment_type_id, fare_amount, total_amount, driver_license, committed_at AS changed_at
FROM main_events
WHERE committed_at IS NULL OR committed_at <= '2024-07-01'
QUALIFY step = max(step) OVER (PARTITION BY trip_id) AND op <> 'D'
