SELECT concat_ws(',',
           CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance' END,
           CASE WHEN (fare_amount >= 0) IS NOT TRUE THEN 'fare' END,
           CASE WHEN (total_amount >= 0) IS NOT TRUE THEN 'total' END,
           CASE WHEN (tpep_pickup_datetime < tpep_dropoff_datetime) IS NOT TRUE THEN 'duration' END,
           CASE WHEN year(tpep_pickup_datetime) IS DISTINCT FROM 2024 THEN 'window' END
       ) AS broken_rules,
       source_file, * EXCLUDE (source_file, staged_at)
FROM raw_trips
WHERE broken_rules <> ''
