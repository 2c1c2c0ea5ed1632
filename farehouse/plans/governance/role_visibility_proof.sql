WITH located AS (
    FROM licensed_trips LEFT JOIN zone_lookup ON zone_id = pickup_zone_id
), visible AS (
    SELECT unnest(['ACCOUNTADMIN', 'DATA_ENGINEER']) AS role_name, trip_id, total_amount, borough, driver_license
    FROM located
    UNION
    SELECT role_name, trip_id, total_amount, borough, NULL
    FROM located
    JOIN role_borough_map USING (borough)
    WHERE role_name NOT IN ('ACCOUNTADMIN', 'DATA_ENGINEER')
), roles AS (
    SELECT role_name FROM role_borough_map WHERE role_name IS NOT NULL
    UNION
    SELECT unnest(['ACCOUNTADMIN', 'DATA_ENGINEER', 'PUBLIC'])
)
SELECT role_name, count(trip_id) AS visible_trips, sum(total_amount) AS visible_revenue,
       string_agg(DISTINCT borough, ',' ORDER BY borough) AS boroughs, count(driver_license) AS readable_licenses
FROM roles
LEFT JOIN visible USING (role_name)
GROUP BY role_name
