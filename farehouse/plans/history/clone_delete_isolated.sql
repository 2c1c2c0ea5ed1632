SELECT unnest(['clone_created', 'original_after_delete', 'original_after_drop']) AS stage,
       count(*) AS trips, count(*) FILTER (pulocationid = 132) AS zone_132_trips, sum(total_amount) AS revenue
FROM valid_trips
UNION ALL
SELECT 'clone_after_delete', count(*), 0, sum(total_amount)
FROM valid_trips
WHERE pulocationid IS DISTINCT FROM 132
