WITH files AS (
    SELECT file_name, if(max(staged_at) < '2024-07-01', 2, 3) AS loaded_in FROM staged_trips GROUP BY ALL
), delivered AS (
    SELECT *, 1 AS loaded_in FROM raw_trips UNION ALL BY NAME FROM typed_staged_trips JOIN files USING (file_name)
), loaded AS (
    SELECT *, tpep_pickup_datetime AS pickup_at, unnest(range(loaded_in, 5)) AS run FROM delivered
), clean AS (
    FROM loaded
    WHERE year(pickup_at) = 2024 AND pickup_at < tpep_dropoff_datetime
      AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
), located AS (
    FROM clean JOIN zone_lookup ON zone_id = pulocationid
), figures (run, table_name, row_count, trips, revenue) AS (
    SELECT run, 'yellow_trips', count(*), count(*), sum(total_amount) FROM loaded GROUP BY run
    UNION ALL
    SELECT run, unnest(['trips_clean', 'fct_trips']), count(*), count(*), sum(total_amount) FROM clean GROUP BY run
    UNION ALL
    SELECT run, 'bi_daily_trips', count(DISTINCT pickup_at::DATE), count(*), sum(total_amount) FROM clean GROUP BY run
    UNION ALL
    SELECT run, 'bi_zone_revenue', count(DISTINCT (borough, zone_name)), count(*), sum(total_amount)
    FROM located
    GROUP BY run
    UNION ALL
    SELECT run, 'bi_trip_summary', count(DISTINCT (month(pickup_at), borough, payment_type, hour(pickup_at))), count(*),
           sum(total_amount)
    FROM located
    WHERE payment_type BETWEEN 1 AND 6
    GROUP BY run
), expected AS (
    SELECT run, unnest(['yellow_trips', 'trips_clean', 'fct_trips',
                        'bi_daily_trips', 'bi_zone_revenue', 'bi_trip_summary']) AS table_name
    FROM (SELECT unnest([1, 2, 3, 4]) AS run)
)
SELECT expected.*, coalesce(row_count, 0) AS row_count, coalesce(trips, 0) AS trips, coalesce(revenue, 0) AS revenue
FROM expected LEFT JOIN figures USING (run, table_name)
