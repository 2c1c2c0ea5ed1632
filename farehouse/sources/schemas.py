"""Explicit schemas for all inputs. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIME = TimestampNTZType()

PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Trip record columns, as reported by the taxi meters.
TRIP_COLUMNS = {
    "vendorid": BIGINT,
    PICKUP_COLUMN: TIME,
    DROPOFF_COLUMN: TIME,
    "passenger_count": BIGINT,
    "trip_distance": DOUBLE,
    "ratecodeid": BIGINT,
    "store_and_fwd_flag": STRING,
    "pulocationid": BIGINT,
    "dolocationid": BIGINT,
    "payment_type": BIGINT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "congestion_surcharge": DOUBLE,
    "airport_fee": DOUBLE,
}
TRIP_SCHEMA = build_schema(**TRIP_COLUMNS)

# Landing Parquet files store timestamps as epoch microseconds and two integer columns as doubles.
STAGED_TRIP_COLUMNS = TRIP_COLUMNS | {
    PICKUP_COLUMN: BIGINT,
    DROPOFF_COLUMN: BIGINT,
    "passenger_count": DOUBLE,
    "ratecodeid": DOUBLE,
}

# Raw table schema shared by all loaders: trip columns plus any lineage metadata available to the loader.
RAW_TRIP_SCHEMA = build_schema(
    file_name=STRING, record_no=BIGINT, staged_at=TIME, load_run=INT, **TRIP_COLUMNS
)

LICENSED_TRIP_VALUE_COLUMNS = {
    "pickup_zone_id": BIGINT,
    "payment_type_id": BIGINT,
    "fare_amount": DOUBLE,
    "total_amount": DOUBLE,
    "driver_license": STRING,
}

ZONE = build_schema(
    zone_id=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
)

INPUT_SCHEMAS = {
    "raw_trips": build_schema(**TRIP_COLUMNS, source_file=STRING, staged_at=TIME),
    "staged_trips": build_schema(
        file_name=STRING, staged_at=TIME, **STAGED_TRIP_COLUMNS
    ),
    "staged_records": build_schema(file_name=STRING, record_no=BIGINT, payload=STRING),
    "zone_lookup": ZONE,
    "zone_csv_lines": build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING),
    "role_borough_map": build_schema(role_name=STRING, borough=STRING),
    "licensed_trips": build_schema(trip_id=BIGINT, **LICENSED_TRIP_VALUE_COLUMNS),
    "trip_changes": build_schema(
        change_id=BIGINT,
        trip_id=BIGINT,
        committed_at=TIME,
        branch_name=STRING,
        op=STRING,
        **LICENSED_TRIP_VALUE_COLUMNS,
    ),
    "warehouse_metering": build_schema(
        account_id=BIGINT, warehouse_name=STRING, start_time=TIME, credits_used=DOUBLE
    ),
    "service_metering": build_schema(
        account_id=BIGINT, service_type=STRING, start_time=TIME, credits_used=DOUBLE
    ),
    "query_history": build_schema(
        query_id=BIGINT,
        account_id=BIGINT,
        query_text=STRING,
        warehouse_name=STRING,
        role_name=STRING,
        start_time=TIME,
        total_elapsed_time=BIGINT,
        bytes_scanned=BIGINT,
    ),
}
