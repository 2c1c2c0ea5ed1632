WITH delivered AS (
    FROM raw_trips UNION ALL BY NAME FROM typed_staged_trips
), clean AS (
    SELECT *, tpep_pickup_datetime AS pickup_at
    FROM delivered
    WHERE year(pickup_at) = 2024 AND pickup_at < tpep_dropoff_datetime
      AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
), located AS (
    FROM clean JOIN zone_lookup ON zone_id = pulocationid
)
SELECT 'raw' AS layer, 'yellow_trips' AS table_name, count(*) AS row_count, sum(total_amount) AS revenue FROM delivered
UNION ALL SELECT 'staging', 'trips_clean', count(*), sum(total_amount) FROM clean
UNION ALL SELECT 'marts', 'fct_trips', count(*), sum(total_amount) FROM clean
UNION ALL SELECT 'marts', 'dim_zone', count(*), NULL FROM zone_lookup
UNION ALL SELECT 'marts', 'dim_date', count(*), NULL FROM year_days
UNION ALL SELECT 'marts', 'dim_' || dimension, count(*), NULL FROM listed_codes GROUP BY dimension
UNION ALL SELECT 'marts', 'bi_daily_trips', count(DISTINCT pickup_at::DATE), sum(total_amount) FROM clean
UNION ALL SELECT 'marts', 'bi_zone_revenue', count(DISTINCT (borough, zone_name)), sum(total_amount) FROM located
UNION ALL
SELECT 'marts', 'bi_trip_summary', count(DISTINCT (month(pickup_at), borough, payment_type, hour(pickup_at))),
       sum(total_amount)
FROM located
WHERE payment_type BETWEEN 1 AND 6
