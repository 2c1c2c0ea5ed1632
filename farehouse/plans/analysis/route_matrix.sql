SELECT pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM valid_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
