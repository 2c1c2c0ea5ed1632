"""Cast source columns to a target schema in strict or permissive mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, NumericType, StructType

from farehouse.functions.numbers import round_half_away
from farehouse.functions.text import matching_condition_names
from farehouse.functions.times import from_epoch
from farehouse.sources.schemas import BIGINT, DOUBLE, STRING, TIME

# Valid numeric strings. Stricter than Spark's cast, which also accepts "NaN", "Infinity" and "1d".
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?\z"


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value to the target type, returning null on failure.

    Fractional values converted to BIGINT are rounded half away from zero, whereas a cast would truncate.
    Numbers converted to timestamps are read as epoch microseconds and must fall within years 1 to 9999.
    """
    if source_type == target_type:
        return value
    if target_type == TIME and (
        source_type == STRING or isinstance(source_type, NumericType)
    ):
        return from_epoch(try_convert(value, source_type, BIGINT))
    if target_type == BIGINT and source_type == STRING:
        return when(
            value.rlike(NUMBER_PATTERN),
            value.try_cast("decimal(19,0)").try_cast(BIGINT),
        )
    if target_type == BIGINT and isinstance(source_type, FractionalType):
        number = value.cast(DOUBLE)
        return when(
            (number >= -(2.0**63)) & (number < 2.0**63),
            round_half_away(number).cast(BIGINT),
        )
    if target_type == DOUBLE and source_type == STRING:
        number = value.try_cast(DOUBLE)
        return when(
            value.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return value.try_cast(target_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the schema, matching column names case-insensitively. A conversion error fails the job.

    Missing columns are filled with nulls and extra columns are dropped.
    """
    columns = []
    for name, (original, converted) in _match_columns(df, schema).items():
        if converted is not original:
            error_message = concat(
                lit(f"Cannot load into {name}: "), original.cast(STRING)
            )
            converted = coalesce(
                converted, when(original.isNotNull(), raise_error(error_message))
            )
        columns.append(converted.alias(name))
    return df.select(columns)


def conform_to_schema_permissive(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`conform_to_schema`, but set invalid values to null and list their columns in ``bad_columns``.

    ``bad_columns`` is a sorted, comma-separated string that is empty for valid rows. ``keep`` lists
    additional columns to pass through.
    """
    matched = _match_columns(df, schema)
    typed_struct = struct(
        *[converted.alias(name) for name, (_, converted) in matched.items()]
    )
    failures = {
        name: matched[name][0].isNotNull() & col(f"_typed.{name}").isNull()
        for name in sorted(matched)
    }
    bad_columns = matching_condition_names(failures).alias("bad_columns")
    return df.withColumn("_typed", _evaluate_once(typed_struct)).select(
        *keep, "_typed.*", bad_columns
    )


def _match_columns(
    df: DataFrame, schema: StructType
) -> dict[str, tuple[Column, Column]]:
    """Map each target column name to its original and converted expressions."""
    source_fields = {field.name.lower(): field for field in df.schema}
    matched = {}
    for target in schema:
        source = source_fields.get(target.name.lower())
        value = df[source.name] if source else lit(None).cast(target.dataType)
        matched[target.name] = value, try_convert(
            value, (source or target).dataType, target.dataType
        )
    return matched


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a Spark generator so that downstream filters cannot re-evaluate it.

    The identity lambda also keeps the expression out of Spark's generated method. With many conversions, that
    method would exceed the JVM's 8,000-byte JIT compilation limit and take twice as long to run.
    """
    return explode(transform(array(value), lambda x: x))
