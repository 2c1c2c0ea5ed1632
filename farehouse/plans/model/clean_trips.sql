SELECT vendorid, ratecodeid, payment_type, pulocationid, dolocationid, store_and_fwd_flag,
       pickup_at, dropoff_at, pickup_date, pickup_hour, strftime(pickup_at, '%a') AS pickup_dow,
       nullif(passenger_count, 0) AS passenger_count, trip_distance, minutes AS trip_duration_min,
       fare_amount, tip_amount, tolls_amount, total_amount, tip_pct
FROM valid_trips
