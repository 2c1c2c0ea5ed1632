SELECT date_trunc('month', pickup_at)::DATE AS month,
       count(*) FILTER (staged_at < '2024-07-01') AS trips_before,
       count(*) AS trips_after,
       sum(total_amount) AS revenue_after
FROM valid_trips
WHERE staged_at < '2024-07-01' OR month(pickup_at) = 5
GROUP BY ALL
