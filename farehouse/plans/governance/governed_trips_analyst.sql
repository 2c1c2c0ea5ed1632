SELECT * REPLACE ('MASKED' AS driver_license)
FROM licensed_trips
WHERE pickup_zone_id IN (
    SELECT zone_id FROM zone_lookup JOIN role_borough_map USING (borough) WHERE role_name = 'ANALYST'
)
