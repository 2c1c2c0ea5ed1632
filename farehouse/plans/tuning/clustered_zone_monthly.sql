SELECT unnest(['plain', 'clustered']) AS layout, date_trunc('month', pickup_at)::TIMESTAMP AS month, count(*) AS trips,
       round(sum(round(fare_amount * 100)) / count(*)) / 100 AS avg_fare
FROM valid_trips
WHERE pulocationid = 132
GROUP BY month
