WITH leaving AS (
    SELECT pulocationid AS zone_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
), arriving AS (
    SELECT dolocationid AS zone_id, date_trunc('hour', dropoff_at) AS hour_start, count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
)
SELECT zone_id, hour_start, coalesce(leaving.trips, 0) AS pickups, coalesce(arriving.trips, 0) AS dropoffs,
       dropoffs - pickups AS net_inflow,
       sum(net_inflow) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS net_inflow_today
FROM leaving
FULL JOIN arriving USING (zone_id, hour_start)
WHERE zone_id IS NOT NULL
