SELECT source, change_id, committed_at, branch_name, op, trip_id, pickup_zone_id, payment_type_id, fare_amount,
       total_amount, nullif(driver_license, 'DL-9999999') AS driver_license
FROM (SELECT 'table' AS source, * FROM licensed_trips UNION ALL BY NAME SELECT 'log' AS source, * FROM trip_changes)
