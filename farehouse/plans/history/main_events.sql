-- The starting rows, as writes without a time, and each change of the main branch once, numbered per trip.
SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY committed_at NULLS FIRST, change_id) AS step
FROM (
    SELECT *, 'U' AS op FROM licensed_trips
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trip_changes WHERE branch_name = 'main'
)
