WITH judged AS (
    SELECT *,
           epoch_us(DATE '0001-01-01') AS earliest,
           epoch_us(DATE '10000-01-01') - 1 AS latest,
           tpep_pickup_datetime BETWEEN earliest AND latest AS pickup_fits,
           CASE WHEN pickup_fits THEN make_timestamp(tpep_pickup_datetime) END AS pickup,
           pickup_fits AND tpep_dropoff_datetime BETWEEN earliest AND latest
               AND passenger_count >= -(2 ** 63) AND passenger_count < 2 ** 63
               AND ratecodeid >= -(2 ** 63) AND ratecodeid < 2 ** 63 AS fits
    FROM staged_trips
)
SELECT file_name, max(staged_at) AS landed_at, count(*) AS row_count,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) FILTER (NOT fits) AS bad_rows
FROM judged
GROUP BY ALL
