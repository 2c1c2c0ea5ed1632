WITH entitled (stage, borough) AS (
    SELECT unnest(['before', 'after']), borough FROM role_borough_map WHERE role_name = 'ANALYST'
    UNION
    SELECT 'after', 'Dunmarrow'
)
SELECT stage, borough, count(*) AS trips, sum(total_amount) AS revenue
FROM entitled
JOIN zone_lookup USING (borough)
JOIN licensed_trips ON pickup_zone_id = zone_id
GROUP BY ALL
