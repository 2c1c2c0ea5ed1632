SELECT branch_name, committed_at, count(DISTINCT trip_id) AS deleted_trips,
       committed_at - INTERVAL 1 MICROSECOND AS read_as_of
FROM trip_changes
WHERE op = 'D'
GROUP BY ALL
HAVING deleted_trips >= 10
