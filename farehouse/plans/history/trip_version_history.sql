WITH commits AS (
    SELECT *, CASE WHEN op <> 'D'
                   THEN (pickup_zone_id, payment_type_id, fare_amount, total_amount, driver_license) END AS state
    FROM main_events
    QUALIFY step = max(step) OVER (PARTITION BY trip_id, committed_at)
), effective AS (
    FROM commits QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY trip_id ORDER BY step)
)
SELECT trip_id, committed_at AS valid_from, lead(committed_at) OVER (PARTITION BY trip_id ORDER BY step) AS valid_to,
       pickup_zone_id, payment_type_id, fare_amount, total_amount, driver_license
FROM effective
QUALIFY op <> 'D'
