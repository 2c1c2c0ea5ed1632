SELECT *
FROM licensed_trips
WHERE trip_id IN (SELECT unnest([37083436, min(trip_id), max(trip_id)]) FROM licensed_trips)
