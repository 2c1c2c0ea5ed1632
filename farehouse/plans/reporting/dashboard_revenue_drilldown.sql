WITH tree AS (
    SELECT CASE grouping(borough, zone_name) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
           borough, zone_name, count(*) AS trips, sum(total_amount) AS revenue
    FROM valid_trips
    JOIN zone_lookup ON zone_id = pulocationid
    GROUP BY ROLLUP (borough, zone_name)
)
SELECT child.*, child.revenue / nullif(parent.revenue, 0) AS share_of_parent
FROM tree child
LEFT JOIN tree parent
       ON parent.level = CASE child.level WHEN 'zone' THEN 'borough' WHEN 'borough' THEN 'total' END
      AND parent.borough IS NOT DISTINCT FROM CASE child.level WHEN 'zone' THEN child.borough END
