WITH trips AS (
    SELECT *, unnest(['all', 'sliced']) AS page
    FROM valid_trips LEFT JOIN zone_lookup ON zone_id = pulocationid
), marked AS (
    SELECT *, page = 'all' OR month(pickup_at) BETWEEN 4 AND 6 AS in_months,
           zone_id IS NOT NULL AND (page = 'all' OR borough IN ('Aldermoor', 'Corvenna')) AS in_boroughs,
           payment_type BETWEEN 1 AND if(page = 'all', 6, 2) AS in_payments
    FROM trips
), tiled AS (
    SELECT page, 'zone' AS tile, borough, zone_name AS label, total_amount, NULL AS tip_amount, NULL AS fare_amount
    FROM marked WHERE in_boroughs
    UNION ALL
    SELECT page, 'day', NULL, pickup_date::VARCHAR, total_amount, NULL, NULL
    FROM marked WHERE in_months
    UNION ALL
    SELECT page, unnest(['total', 'month', 'hour', 'payment']), NULL,
           unnest([NULL, month(pickup_at), pickup_hour, payment_type])::VARCHAR, total_amount, tip_amount, fare_amount
    FROM marked WHERE in_months AND in_boroughs AND in_payments
)
SELECT page, tile, borough, label, count(*) AS trips, sum(total_amount) AS revenue,
       100 * sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate_pct
FROM tiled
GROUP BY ALL
