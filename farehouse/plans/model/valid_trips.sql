-- The raw trips that pass cleaning, with the values that other files derive their results from.
SELECT *,
       tpep_pickup_datetime AS pickup_at,
       tpep_dropoff_datetime AS dropoff_at,
       pickup_at::DATE AS pickup_date,
       hour(pickup_at)::INTEGER AS pickup_hour,
       date_diff('second', pickup_at, dropoff_at) / 60 AS minutes,
       round(round(tip_amount * 100) * 10000 / nullif(round(fare_amount * 100), 0)) / 100 AS tip_pct,
       total_amount::DECIMAL(24, 6) AS exact_total
FROM raw_trips
WHERE year(pickup_at) = 2024 AND pickup_at < dropoff_at
  AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
