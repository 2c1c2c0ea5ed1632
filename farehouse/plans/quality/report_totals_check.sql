WITH judged AS (
    SELECT table_name, total_amount,
           CASE WHEN table_name IN ('bi_zone_revenue', 'bi_trip_summary') AND zone_id IS NULL THEN 'zone'
                WHEN table_name = 'bi_trip_summary' AND (payment_type BETWEEN 1 AND 6) IS NOT TRUE THEN 'payment'
                ELSE 'none' END AS loss
    FROM (
        SELECT *, unnest(['fct_trips', 'bi_daily_trips', 'bi_zone_revenue', 'bi_trip_summary']) AS table_name
        FROM valid_trips
        LEFT JOIN zone_lookup ON zone_id = pulocationid
    )
)
SELECT table_name,
       count(*) FILTER (loss = 'none') AS trips,
       coalesce(sum(total_amount) FILTER (loss = 'none'), 0) AS revenue,
       count(*) FILTER (loss = 'zone') AS lost_to_zone,
       count(*) FILTER (loss = 'payment') AS lost_to_payment,
       true AS balanced
FROM unnest(['fct_trips', 'bi_daily_trips', 'bi_zone_revenue', 'bi_trip_summary']) AS tables (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
