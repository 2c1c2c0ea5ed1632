"""Declarative data quality tests on table columns, and expectations that fail a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from farehouse.functions.numbers import coalesce_zero
from farehouse.operators.joins import lookup_join, union_all


class ExpectationError(Exception):
    """Raised when the data does not meet a job's expectation."""


@dataclass(frozen=True)
class ColumnTests:
    """The tests to run on one column. ``listed_in`` names the parent table and column that hold its valid values."""

    model: str
    column: str
    unique: bool = False
    not_null: bool = False
    listed_in: tuple[str, str] | None = None


def run_data_tests(
    tables: Mapping[str, DataFrame], specs: Sequence[ColumnTests]
) -> DataFrame:
    """Run the tests and return one row each with its number of ``failures``. A failure does not stop the run.

    ``unique`` counts the values that occur more than once, ``not_null`` the rows with null, and
    ``relationships`` the rows whose value is missing from the parent column.
    """
    # Batch the integer keys into one column so that they share stages and a single broadcast.
    key_specs = [spec for spec in specs if _is_integer_key(tables, spec)]
    batches = [key_specs, *([spec] for spec in specs if spec not in key_specs)]
    results = union_all(_run_column_tests(tables, batch) for batch in batches if batch)
    return results.withColumn("passed", col("failures") == 0)


def expect_rows(
    df: DataFrame,
    description: str,
    *,
    exactly: int | None = None,
    at_most: int | None = None,
) -> None:
    """Raise :class:`ExpectationError` unless the row count is as expected."""
    row_count = df.count()
    if exactly is not None and row_count != exactly:
        raise ExpectationError(
            f"{description}: expected {exactly} rows, found {row_count}"
        )
    if at_most is not None and row_count > at_most:
        raise ExpectationError(
            f"{description}: expected at most {at_most} rows, found {row_count}"
        )


def _is_integer_key(tables: Mapping[str, DataFrame], spec: ColumnTests) -> bool:
    (field,) = tables[spec.model].select(spec.column).schema
    return (
        spec.unique and not spec.listed_in and isinstance(field.dataType, IntegralType)
    )


def _run_column_tests(
    tables: Mapping[str, DataFrame], batch: Sequence[ColumnTests]
) -> DataFrame:
    """Run all tests for a column or batch of keys from one set of value counts, which also avoids skew."""
    values = union_all(
        tables[spec.model].select(
            lit(origin).alias("origin"), col(spec.column).alias("value")
        )
        for origin, spec in enumerate(batch)
    )
    if _is_integer_key(tables, batch[0]):
        values = _find_suspect_keys(values)
    counts = values.groupBy("origin", "value").count()
    if batch[0].listed_in:
        parent, parent_column = batch[0].listed_in
        valid = (
            tables[parent]
            .select(col(parent_column).alias("value"), lit(True).alias("listed"))
            .distinct()
        )
        counts = counts.join(valid, "value", "left")
    results = [
        result
        for origin, spec in enumerate(batch)
        for result in _result_aggregates(spec, origin)
    ]
    return counts.agg(array(results).alias("results")).select(inline("results"))


def _result_aggregates(spec: ColumnTests, origin: int) -> list[Column]:
    """Build aggregate expressions that compute each test's result row from the value counts of one ``origin``."""
    value = col("value")
    row_count = when(col("origin") == origin, col("count"))
    failures = {}
    if spec.unique:
        failures["unique"] = count_if(value.isNotNull() & (row_count > 1))
    if spec.not_null:
        failures["not_null"] = F.sum(when(value.isNull(), row_count))
    if spec.listed_in:
        failures["relationships"] = F.sum(
            when(value.isNotNull() & col("listed").isNull(), row_count)
        )
    labels = lit(spec.model).alias("model"), lit(spec.column).alias("column_name")
    return [
        struct(
            *labels,
            lit(test).alias("test"),
            coalesce_zero(failures[test]).alias("failures"),
        )
        for test in failures
    ]


def _find_suspect_keys(values: DataFrame) -> DataFrame:
    """Return all rows in the 64-value buckets that contain a null or duplicate integer ``value``, per ``origin``.

    Counting a key's values needs one in-memory entry per row. A bitmap needs only one bit per value,
    and a bucket with as many set bits as rows cannot contain nulls or duplicates.
    """
    bucketed = values.withColumn("_range", shiftright(coalesce_zero(col("value")), 6))
    distinct_count = bit_count(bit_or(expr("shiftleft(1L, int(value & 63))")))
    buckets = bucketed.groupBy("origin", "_range").agg(
        (count("*") - coalesce_zero(distinct_count)).alias("_surplus")
    )
    suspect_buckets = buckets.filter("_surplus > 0").drop("_surplus")
    return lookup_join(bucketed, suspect_buckets, ["origin", "_range"]).select(
        values.columns
    )
