WITH gaps AS (
    SELECT *, round(100 * (total_amount - list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
    ]))) AS gap
    FROM valid_trips
)
SELECT vendorid, date_trunc('month', pickup_at)::DATE AS month, count(*) AS trips,
       count(*) FILTER (gap > 0) AS over_trips,
       count(*) FILTER (gap < 0) AS under_trips,
       sum(greatest(gap, 0))::BIGINT AS over_cents,
       sum(greatest(-gap, 0))::BIGINT AS under_cents
FROM gaps
GROUP BY ALL
