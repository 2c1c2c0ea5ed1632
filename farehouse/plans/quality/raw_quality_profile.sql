WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (trip_distance <= 0) AS zero_or_neg_distance,
           count(*) FILTER (fare_amount < 0) AS negative_fare,
           count(*) FILTER (total_amount < 0) AS negative_total,
           count(*) FILTER (coalesce(passenger_count, 0) = 0) AS zero_or_null_passengers,
           count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_before_pickup,
           count(*) FILTER (year(tpep_pickup_datetime) <> 2024) AS pickup_outside_window
    FROM raw_trips
)
SELECT 'count' AS metric, COLUMNS(*)::DOUBLE FROM counts
UNION ALL
SELECT 'pct_of_total', 100, round(COLUMNS(* EXCLUDE (total_rows)) * 10000 / nullif(total_rows, 0)) / 100 FROM counts
