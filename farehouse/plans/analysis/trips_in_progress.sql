SELECT moment, count(pickup_at) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 15 MINUTES) AS moments (moment)
LEFT JOIN valid_trips ON pickup_at <= moment AND moment < dropoff_at
GROUP BY moment
