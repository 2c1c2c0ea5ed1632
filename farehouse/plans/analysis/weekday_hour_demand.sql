WITH week AS (
    SELECT day_name, is_weekend, count(*) AS days, unnest(range(24))::INTEGER AS pickup_hour
    FROM year_days
    GROUP BY day_name, is_weekend
), grid AS (
    SELECT borough, unnest((SELECT list(week) FROM week), recursive := true) FROM zone_lookup GROUP BY borough
), located AS (
    FROM valid_trips JOIN zone_lookup ON zone_id = pulocationid
)
SELECT g.borough, day_name, g.pickup_hour, is_weekend, count(pickup_at) AS trips, trips / days AS trips_per_day
FROM grid g
LEFT JOIN located t
       ON t.borough IS NOT DISTINCT FROM g.borough
      AND strftime(pickup_at, '%a') = day_name AND t.pickup_hour = g.pickup_hour
GROUP BY g.borough, day_name, g.pickup_hour, is_weekend, days
