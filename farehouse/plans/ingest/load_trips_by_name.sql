WITH loadable AS (
    SELECT file_name, record_no, map(list(name), list(text)) AS field
    FROM record_values
    GROUP BY file_name, record_no
    HAVING NOT bool_or(not_an_object OR is_bad)
)
SELECT file_name, record_no,
       field['vendorid']::BIGINT AS vendorid,
       make_timestamp(field['tpep_pickup_datetime']::BIGINT) AS tpep_pickup_datetime,
       make_timestamp(field['tpep_dropoff_datetime']::BIGINT) AS tpep_dropoff_datetime,
       field['passenger_count']::BIGINT AS passenger_count,
       field['trip_distance']::DOUBLE AS trip_distance,
       field['ratecodeid']::BIGINT AS ratecodeid,
       field['store_and_fwd_flag'] AS store_and_fwd_flag,
       field['pulocationid']::BIGINT AS pulocationid,
       field['dolocationid']::BIGINT AS dolocationid,
       field['payment_type']::BIGINT AS payment_type,
       field['fare_amount']::DOUBLE AS fare_amount,
       field['extra']::DOUBLE AS extra,
       field['mta_tax']::DOUBLE AS mta_tax,
       field['tip_amount']::DOUBLE AS tip_amount,
       field['tolls_amount']::DOUBLE AS tolls_amount,
       field['improvement_surcharge']::DOUBLE AS improvement_surcharge,
       field['total_amount']::DOUBLE AS total_amount,
       field['congestion_surcharge']::DOUBLE AS congestion_surcharge,
       field['airport_fee']::DOUBLE AS airport_fee
FROM loadable
