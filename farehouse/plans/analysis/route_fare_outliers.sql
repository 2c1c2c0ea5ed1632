WITH RECURSIVE passes AS (
    SELECT pulocationid, dolocationid, pickup_at, fare_amount,
           0 AS flagged_round, NULL::DOUBLE AS route_mean, false AS is_far
    FROM valid_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    UNION ALL
    SELECT pulocationid, dolocationid, pickup_at, fare_amount, flagged_round + 1, avg(fare_amount) OVER route AS mean,
           coalesce(abs(fare_amount - mean) > 3 * stddev_samp(fare_amount) OVER route + 0.001, false)
    FROM passes
    WHERE NOT is_far AND flagged_round < 10
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT * EXCLUDE (is_far) FROM passes WHERE is_far
