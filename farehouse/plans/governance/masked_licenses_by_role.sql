SELECT unnest(['ACCOUNTADMIN', 'DATA_ENGINEER']) AS role_name, * FROM licensed_trips
UNION ALL
SELECT 'ANALYST', * REPLACE ('MASKED' AS driver_license) FROM licensed_trips
