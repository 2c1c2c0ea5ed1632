SELECT month, borough, payment_type AS payment_type_id, count(*) AS trips, sum(total_amount) AS revenue,
       sum(fare_amount) AS fares, sum(tip_amount) AS tips, avg(trip_distance) AS avg_distance
FROM covered_trips
GROUP BY ALL
