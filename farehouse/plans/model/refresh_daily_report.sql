SELECT pickup_date AS trip_date, count(*) AS trips, round(sum(exact_total), 2)::DOUBLE AS revenue,
       count(*) FILTER (staged_at >= '2024-07-01') AS added_trips,
       CASE added_trips WHEN trips THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS action
FROM valid_trips
GROUP BY pickup_date
