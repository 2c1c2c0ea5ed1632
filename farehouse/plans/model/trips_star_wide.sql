SELECT pickup_at, dropoff_at, strftime(pickup_at, '%a') AS day_name, isodow(pickup_at) > 5 AS is_weekend,
       pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone,
       (SELECT description FROM listed_codes WHERE dimension = 'rate_code' AND code = ratecodeid) AS rate_code,
       (SELECT description FROM listed_codes WHERE dimension = 'payment_type' AND code = payment_type) AS payment,
       (SELECT description FROM listed_codes WHERE dimension = 'vendor' AND code = vendorid) AS vendor,
       trip_distance, total_amount
FROM valid_trips
LEFT JOIN zone_lookup pickup ON pickup.zone_id = pulocationid
LEFT JOIN zone_lookup dropoff ON dropoff.zone_id = dolocationid
