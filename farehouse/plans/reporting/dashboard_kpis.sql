SELECT count(*) AS trips, sum(total_amount) AS revenue, sum(fare_amount) AS fares, sum(tip_amount) AS tips,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance, 100 * tips / nullif(fares, 0) AS tip_rate_pct
FROM covered_trips
