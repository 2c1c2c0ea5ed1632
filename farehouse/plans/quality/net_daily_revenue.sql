WITH records AS (
    SELECT * EXCLUDE (source_file, staged_at), count(*) AS copies
    FROM raw_trips
    WHERE year(tpep_pickup_datetime) = 2024
    GROUP BY ALL
), marked AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date, total_amount::DECIMAL(18, 2) AS amount, copies,
           row_number() OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                            total_amount
           ) <= (
               SELECT count(*)
               FROM records AS refund
               WHERE refund.total_amount < 0 AND -refund.total_amount = ride.total_amount
                 AND refund.tpep_pickup_datetime = ride.tpep_pickup_datetime
                 AND refund.tpep_dropoff_datetime = ride.tpep_dropoff_datetime
                 AND refund.vendorid IS NOT DISTINCT FROM ride.vendorid
                 AND refund.pulocationid IS NOT DISTINCT FROM ride.pulocationid
                 AND refund.dolocationid IS NOT DISTINCT FROM ride.dolocationid
           ) AS is_refunded
    FROM records AS ride
    WHERE trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT trip_date,
       count(*) AS rides,
       sum(amount * copies)::DOUBLE AS reported,
       sum(amount * (copies - 1))::DOUBLE AS resent,
       sum(if(is_refunded, amount, 0))::DOUBLE AS refunded,
       sum(if(is_refunded, 0, amount))::DOUBLE AS net
FROM marked
GROUP BY ALL
