SELECT pickup_date AS trip_date, count(*) AS trips, round(sum(exact_total), 2)::DOUBLE AS revenue
FROM valid_trips
GROUP BY ALL
