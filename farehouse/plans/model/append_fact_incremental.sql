SELECT row_number() OVER (ORDER BY load_run, pickup_at) AS trip_id, *
FROM (
    SELECT CASE WHEN staged_at < '2024-07-01' THEN 1 ELSE 2 END AS load_run, pickup_at, pickup_date AS date_key
    FROM valid_trips
)
