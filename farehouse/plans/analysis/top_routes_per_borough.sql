WITH routes AS (
    SELECT borough, month(pickup_at)::INTEGER AS month, pulocationid, dolocationid, count(*) AS trips
    FROM valid_trips
    JOIN zone_lookup ON zone_id = pulocationid
    WHERE dolocationid IN (SELECT zone_id FROM zone_lookup)
    GROUP BY ALL
)
SELECT borough, month, row_number() OVER (peers ORDER BY trips DESC, pulocationid, dolocationid)::INTEGER AS position,
       pulocationid, dolocationid, trips, trips / sum(trips) OVER peers AS share
FROM routes
WINDOW peers AS (PARTITION BY borough, month)
QUALIFY position <= 5
