WITH RECURSIVE series AS (
    SELECT code AS vendor_id, day AS trip_date, count(pickup_at) AS trips
    FROM (SELECT day, unnest((SELECT list(DISTINCT vendorid) FROM valid_trips)) AS code FROM year_days)
    LEFT JOIN valid_trips ON vendorid IS NOT DISTINCT FROM code AND pickup_date = day
    GROUP BY ALL
), judged AS (
    SELECT *, NULL::DOUBLE AS usual_trips, 'OK' AS status, [trips] AS recent
    FROM series
    WHERE dayofyear(trip_date) <= 7
    UNION ALL
    SELECT today.*, list_median(earlier.recent) AS usual,
           CASE WHEN abs(today.trips - usual) <= greatest(usual / 4, 4 * sqrt(usual + 1)) THEN 'OK'
                WHEN today.trips < usual THEN 'LOW'
                ELSE 'HIGH' END AS verdict,
           if(verdict = 'LOW', earlier.recent, list_prepend(today.trips, earlier.recent)[1:4])
    FROM judged AS earlier
    JOIN series AS today
      ON today.vendor_id IS NOT DISTINCT FROM earlier.vendor_id AND today.trip_date = earlier.trip_date + 7
)
SELECT * EXCLUDE (recent) FROM judged
