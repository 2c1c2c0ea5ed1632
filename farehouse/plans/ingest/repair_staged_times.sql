WITH repaired AS (
    SELECT file_name,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing'
                WHEN abs(tpep_pickup_datetime::HUGEINT) < 1e11 THEN 'seconds'
                WHEN abs(tpep_pickup_datetime::HUGEINT) < 1e14 THEN 'milliseconds'
                ELSE 'microseconds' END AS unit,
           tpep_pickup_datetime::HUGEINT
               * CASE unit WHEN 'seconds' THEN 1000000 WHEN 'milliseconds' THEN 1000 ELSE 1 END AS micros,
           CASE WHEN micros >= epoch_us(DATE '0001-01-01') AND micros < epoch_us(DATE '10000-01-01')
                THEN make_timestamp(micros::BIGINT) END AS pickup
    FROM staged_trips
)
SELECT file_name, unit, count(*) AS row_count, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       count(*) FILTER (year(pickup) <> 2024) AS outside_2024
FROM repaired
GROUP BY ALL
