SELECT borough, count(*) AS trips,
       count(*) FILTER (alike = 1) AS unique_trips, count(*) FILTER (alike < 5) AS exposed_trips
FROM (
    SELECT *, count(*) OVER (PARTITION BY pickup_zone_id, payment_type_id, fare_amount, total_amount) AS alike
    FROM licensed_trips
)
JOIN zone_lookup ON zone_id = pickup_zone_id
GROUP BY ALL
