"""Read CSV files as rows of ``file_name``, ``line_no`` and ``line_text``, and parse them against a schema.

Spark's CSV reader applies one file's header to all files and accepts lines with unclosed quotes.
Splitting lines with an expression allows per-file headers and flags every malformed line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from farehouse.operators.joins import lookup_join
from farehouse.sources.schemas import BIGINT, STRING

BLANKS = " \t"
# Matches one quoted or unquoted field and its trailing comma. Quoted fields escape quotes by doubling them.
FIELD_PATTERN = r'\G([ \t]*+(?:"(?:[^"]|"")*+"[ \t]*+|(?!")[^,]*+)),'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read small text files, such as lookup tables, as numbered lines. Each file is read by a single task."""
    files_df = spark.read.text(str(path), wholetext=True)
    lines = split(regexp_replace("value", r"\A\uFEFF|\r?\n\z", ""), r"\r?\n")
    numbered_df = files_df.select(col("_metadata.file_name"), posexplode(lines))
    return numbered_df.selectExpr(
        "file_name", "pos + 1L AS line_no", "col AS line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, returning null if it is empty or has an unclosed quote.

    Spaces and tabs are trimmed around fields but preserved inside quotes. Empty unquoted fields become null.
    """

    def unquote(field: Column) -> Column:
        field = btrim(field, lit(BLANKS))
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)
    return when(
        (line != "") & (array_join(fields, ",") == line), transform(fields, unquote)
    )


def parse_by_position(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines, skipping each file's header and mapping fields to the schema by position.

    The result contains ``file_name``, the schema columns and ``is_valid``.
    """
    positions = {name: lit(index) for index, name in enumerate(schema.names)}
    return _typed(_split_data_lines(lines_df), schema, positions, lit(len(schema)))


def parse_by_header(
    lines_df: DataFrame, schema: StructType, header_names: Mapping[str, str]
) -> DataFrame:
    """Like :func:`parse_by_position`, but match fields case-insensitively against each file's header.

    ``header_names`` maps schema column names to header names where they differ. Columns missing from a
    header are null, and files without a parsable header produce no rows.
    """
    names = transform(split_fields(col("line_text")), lambda name: lower(name))
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_name", names.alias("header")
    )
    fields_df = lookup_join(
        _split_data_lines(lines_df),
        headers_df.filter(col("header").isNotNull()),
        ["file_name"],
    )
    positions = {
        name: array_position("header", header_names.get(name, name).lower()).cast("int")
        - 1
        for name in schema.names
    }
    return _typed(fields_df, schema, positions, size("header"))


def _split_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") != 1).select(
        "file_name", split_fields(col("line_text")).alias("fields")
    )


def _typed(
    fields_df: DataFrame,
    schema: StructType,
    positions: Mapping[str, Column],
    num_fields: Column,
) -> DataFrame:
    is_valid = size("fields").eqNullSafe(num_fields)
    columns = []
    for field in schema:
        value = text = get("fields", positions[field.name])
        if field.dataType != STRING:
            value = text.try_cast(field.dataType)
            if field.dataType == BIGINT:
                value = when(text.rlike(INTEGER_PATTERN), value)
            is_valid &= text.isNull() | (text == "") | value.isNotNull()
        columns.append(value.alias(field.name))
    return fields_df.select("file_name", *columns, is_valid.alias("is_valid"))
