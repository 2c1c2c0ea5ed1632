WITH last_write AS (
    FROM main_events WHERE op <> 'D' QUALIFY step = max(step) OVER (PARTITION BY trip_id)
)
SELECT w.trip_id, w.pickup_zone_id, w.payment_type_id, w.fare_amount, w.total_amount, w.driver_license,
       d.committed_at AS deleted_at
FROM last_write w
JOIN main_events d ON d.trip_id = w.trip_id AND d.step = w.step + 1
