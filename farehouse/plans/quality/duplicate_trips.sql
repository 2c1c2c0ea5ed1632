SELECT * EXCLUDE (source_file, staged_at),
       count(*) AS copies, count(DISTINCT source_file) AS files, min(staged_at) AS first_staged_at
FROM raw_trips
GROUP BY ALL
HAVING copies > 1
