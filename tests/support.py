"""Test helpers for building small inputs and comparing results regardless of row order."""

import contextlib
import io
import math
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.jobs import sql_definition
from farehouse.plans.model.staging import clean_trips
from farehouse.sources.schemas import DROPOFF_COLUMN, INPUT_SCHEMAS, PICKUP_COLUMN


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def parse_timestamp(text):
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def trip(pickup="2024-05-06 08:00", minutes=10, **values):
    """Build a synthetic raw trip whose default values pass the cleaning rules."""
    pickup = parse_timestamp(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "vendorid": 1,
        PICKUP_COLUMN: pickup,
        DROPOFF_COLUMN: pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "source_file": "first.parquet",
        "staged_at": parse_timestamp("2024-06-01"),
    }
    return defaults | values


def write_rows(path, schema, rows):
    """Write dicts or tuples to a single Parquet file. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_inputs(folder, **tables):
    """Write all input tables to a directory. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(Path(folder) / f"{name}.parquet", schema, tables.get(name, ()))
    return str(folder)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the input tables and return its rows. The ``clean`` view holds the cleaned trips."""
    conn = connect_duckdb(data_dir)
    conn.execute(f"CREATE VIEW clean AS {sql_definition(clean_trips)}")
    return conn.sql(query).fetchall()


def get_query_plan(df, mode="formatted"):
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def measure_stage_metrics(spark, action):
    """Run ``action`` and count its ``stages``, input records (``read``) and shuffle write records (``shuffled``)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    metrics = Counter()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        if stage.numCompleteTasks():
            metrics.update(
                stages=1,
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )
    return metrics


def list_parquet_files(folder):
    """Recursively list the Parquet part files in a local directory."""
    return set(Path(str(folder).removeprefix("file:")).rglob("part-*.parquet"))


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    result = _collect_if_dataframe(result)
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_sampled_from(sample, population):
    """Assert that no row occurs more often in the sample than in the population."""
    assert not Counter(collect_rows(sample)) - Counter(collect_rows(population))


def assert_matches_sql(result, job, data_dir):
    """Assert that a result has the same columns, types and rows as the job's SQL run on the same input."""
    actual = _collect_if_dataframe(result)
    expected = pa.table(connect_duckdb(data_dir).sql(sql_definition(job)))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def _collect_if_dataframe(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        repr(non_floats),
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right
