WITH windows AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, pickup_at) - to_minutes(unnest([0, 30])) AS window_start FROM valid_trips
)
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue
FROM windows
GROUP BY ALL
