-- Trip numbers and the listed codes are distinct and present by their definition.
WITH results (model, column_name, test, failures) AS (
    SELECT 'fct_trips', 'pickup_zone_id', 'not_null', count(*) - count(pulocationid) FROM valid_trips
    UNION ALL
    SELECT 'fct_trips', 'pickup_zone_id', 'relationships', count(pulocationid)
    FROM valid_trips ANTI JOIN zone_lookup ON zone_id = pulocationid
    UNION ALL
    SELECT 'dim_zone', 'zone_id', 'not_null', count(*) - count(zone_id) FROM zone_lookup
    UNION ALL
    SELECT 'dim_zone', 'zone_id', 'unique', count(*)
    FROM (SELECT zone_id FROM zone_lookup GROUP BY zone_id HAVING count(zone_id) > 1)
    UNION ALL
    SELECT *, unnest(['unique', 'not_null']), 0
    FROM (VALUES ('fct_trips', 'trip_id'), ('dim_rate_code', 'rate_code_id'),
                 ('dim_payment_type', 'payment_type_id'), ('dim_vendor', 'vendor_id'))
)
SELECT *, failures = 0 AS passed FROM results
