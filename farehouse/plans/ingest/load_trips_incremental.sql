SELECT file_name,
       CASE WHEN max(staged_at) < '2024-07-01' THEN 1 ELSE 2 END AS load_run,
       count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       round(sum(total_amount::DECIMAL(24, 6)), 2)::DOUBLE AS total_amount
FROM typed_staged_trips
GROUP BY file_name
