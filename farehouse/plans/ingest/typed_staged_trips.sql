-- The staged trips in the types of the raw table.
SELECT * REPLACE (
    make_timestamp(tpep_pickup_datetime) AS tpep_pickup_datetime,
    make_timestamp(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    round(passenger_count)::BIGINT AS passenger_count,
    round(ratecodeid)::BIGINT AS ratecodeid
)
FROM staged_trips
