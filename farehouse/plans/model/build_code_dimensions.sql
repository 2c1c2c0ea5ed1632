WITH used AS (
    UNPIVOT (SELECT ratecodeid AS rate_code, payment_type, vendorid AS vendor FROM valid_trips)
    ON COLUMNS(*) INTO NAME dimension VALUE code
)
SELECT dimension, code, description, count(used.code) AS trips
FROM listed_codes
LEFT JOIN used USING (dimension, code)
GROUP BY ALL
