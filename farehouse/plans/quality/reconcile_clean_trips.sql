SELECT count(*) AS total_trips, (SELECT count(*) FROM valid_trips) AS clean_trips,
       total_trips - (SELECT count(*) FROM valid_trips) AS dropped_trips,
       round((total_trips - (SELECT count(*) FROM valid_trips)) * 10000 / nullif(total_trips, 0)) / 100 AS pct_dropped
FROM raw_trips
