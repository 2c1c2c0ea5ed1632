WITH readers AS (
    SELECT stage, unnest(['ACCOUNTADMIN', 'DATA_ENGINEER', 'ANALYST', 'AUDITOR', 'PUBLIC']) AS role_name
    FROM (SELECT unnest(['stored', 'masked', 'filtered', 'revoked']) AS stage)
), located AS (
    SELECT *, (SELECT list(role_name) FROM role_borough_map AS map WHERE map.borough = zone.borough) AS entitled
    FROM licensed_trips LEFT JOIN zone_lookup AS zone ON zone_id = pickup_zone_id
), seen AS (
    SELECT *, role_name IN ('ACCOUNTADMIN', 'DATA_ENGINEER') AS privileged,
           if(privileged OR stage = 'stored' OR trip_id IS NULL, driver_license, 'MASKED') AS shown
    FROM readers
    LEFT JOIN located
           ON role_name IN ('ACCOUNTADMIN', 'DATA_ENGINEER') OR stage IN ('stored', 'masked')
           OR list_contains(entitled, role_name) AND NOT (stage = 'revoked' AND role_name = 'ANALYST')
)
SELECT stage, role_name, count(trip_id) AS visible_trips, sum(total_amount) AS visible_revenue,
       count(DISTINCT borough) AS visible_boroughs, count(DISTINCT shown) AS distinct_licenses,
       count(*) FILTER (shown = 'DL-9999999') AS license_hits
FROM seen
GROUP BY ALL
