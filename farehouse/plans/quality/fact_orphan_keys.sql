WITH used AS (
    SELECT unnest(['pickup_zone_id', 'dropoff_zone_id', 'rate_code_id', 'payment_type_id', 'vendor_id']) AS foreign_key,
           unnest([pulocationid, dolocationid, ratecodeid, payment_type, vendorid]) AS key_value,
           total_amount
    FROM valid_trips
), listed (foreign_key, key_value) AS (
    SELECT unnest(['pickup_zone_id', 'dropoff_zone_id']), zone_id FROM zone_lookup
    UNION ALL
    SELECT dimension || '_id', code FROM listed_codes
)
SELECT foreign_key, key_value, count(*) AS trips, sum(total_amount) AS revenue
FROM used
ANTI JOIN listed USING (foreign_key, key_value)
GROUP BY ALL
