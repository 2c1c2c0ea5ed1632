SELECT borough, zone_name, count(*) AS trips, round(sum(exact_total), 2)::DOUBLE AS revenue
FROM valid_trips
JOIN zone_lookup ON zone_id = pulocationid
GROUP BY ALL
