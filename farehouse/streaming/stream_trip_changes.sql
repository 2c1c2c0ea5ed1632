SELECT DISTINCT ON (branch_name, trip_id)
       branch_name, trip_id, change_id, committed_at, op = 'D' AS is_deleted,
       if(is_deleted, NULL, pickup_zone_id) AS pickup_zone_id,
       if(is_deleted, NULL, payment_type_id) AS payment_type_id,
       if(is_deleted, NULL, fare_amount) AS fare_amount,
       if(is_deleted, NULL, total_amount) AS total_amount,
       if(is_deleted, NULL, driver_license) AS driver_license
FROM trip_changes
ORDER BY committed_at DESC, change_id DESC
