SELECT *, least(reversals, originals) AS matched
FROM (
    SELECT vendorid, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
           pulocationid, dolocationid, abs(total_amount) AS amount,
           count(*) FILTER (total_amount < 0) AS reversals,
           count(*) FILTER (total_amount > 0) AS originals
    FROM raw_trips
    GROUP BY ALL
)
WHERE reversals > 0
