WITH stages (stage, form, raw_until, staged_until) AS (
    VALUES ('built', 'table', '2024-07-01', '2024-07-01'), ('built', 'view', '2024-07-01', '2024-07-01'),
           ('loaded', 'table', 'infinity', '2024-07-01'), ('loaded', 'view', 'infinity', 'infinity'),
           ('refreshed', 'table', 'infinity', 'infinity'), ('refreshed', 'view', 'infinity', 'infinity')
), counted AS (
    SELECT stage, form,
           (SELECT count(*) FROM raw_trips WHERE staged_at < raw_until::TIMESTAMP) AS total_trips,
           (SELECT count(*) FROM valid_trips WHERE staged_at < staged_until::TIMESTAMP) AS staging_trips,
           (SELECT count(*) FROM valid_trips WHERE staged_at < raw_until::TIMESTAMP) AS wanted
    FROM stages
)
SELECT * EXCLUDE (wanted), total_trips - staging_trips AS dropped_trips,
       round(dropped_trips * 10000 / nullif(total_trips, 0)) / 100 AS pct_dropped,
       wanted - staging_trips AS missing_trips, wanted = staging_trips AS is_current
FROM counted
