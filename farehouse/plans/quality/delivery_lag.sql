SELECT *, sum(trips) OVER (PARTITION BY month ORDER BY months_later) / sum(trips) OVER (PARTITION BY month)
          AS share_arrived
FROM (
    SELECT date_trunc('month', pickup_at)::DATE AS month,
           date_diff('month', pickup_at, staged_at)::INTEGER AS months_later,
           count(*) AS trips, round(sum(exact_total), 2)::DOUBLE AS revenue
    FROM valid_trips
    GROUP BY ALL
)
