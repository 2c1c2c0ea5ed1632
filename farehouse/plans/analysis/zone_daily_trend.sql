WITH days AS (
    SELECT zone_id, trip_date, count(pickup_at) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT zone_id, unnest((SELECT list(day) FROM year_days)) AS trip_date FROM zone_lookup)
    LEFT JOIN valid_trips ON pulocationid = zone_id AND pickup_date = trip_date
    GROUP BY ALL
)
SELECT zone_id, trip_date, trips,
       avg(trips) OVER (series ROWS 6 PRECEDING) AS trips_7d_avg,
       lag(trips, 7) OVER series AS trips_week_before,
       sum(revenue) OVER series AS revenue_ytd
FROM days
WINDOW series AS (PARTITION BY zone_id ORDER BY trip_date)
