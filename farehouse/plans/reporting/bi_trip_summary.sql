SELECT 2024 AS year, month, month_name, borough, payment AS payment_type, pickup_hour, count(*) AS trips,
       round(sum(exact_total), 2)::DOUBLE AS revenue,
       round(sum(tip_amount::DECIMAL(24, 6)), 2)::DOUBLE AS tips,
       round(sum(fare_amount::DECIMAL(24, 6)), 2)::DOUBLE AS fares,
       round(sum(round(trip_distance * 100)) / count(*)) / 100 AS avg_distance
FROM covered_trips
GROUP BY ALL
