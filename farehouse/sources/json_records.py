"""Parse raw records containing one JSON object per row, regardless of field name case or order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    lower,
    map_contains_key,
    map_keys,
    map_values,
    nullif,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from farehouse.sources.conversion import conform_to_schema_permissive

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARKER = "end of payload"


def with_payload_fields(df: DataFrame) -> DataFrame:
    """Add a ``fields`` column containing the top-level fields of ``payload`` as a string map.

    The map is null unless the payload is exactly one complete JSON object.
    """
    # from_json ignores trailing content, so detect it by wrapping the payload in an array ending in a sentinel.
    wrapped = concat(lit("["), "payload", lit(f',{{"{END_MARKER}": null}}]'))
    items = from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    is_complete = (size("_items") == 2) & map_contains_key(get("_items", 1), END_MARKER)
    # The explode generator ensures the payload is parsed once, however often the result is referenced.
    parsed_df = df.withColumn("_items", explode(array(items)))
    return parsed_df.select(
        *df.columns, when(is_complete, get("_items", 0)).alias("fields")
    )


def parse_records(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema columns parsed from ``payload``, matching field names case-insensitively.

    ``reason`` is null for valid records, otherwise ``not_an_object`` or ``bad_value``.
    For ``bad_value``, ``bad_columns`` lists the columns that failed conversion.
    """
    # Look up names in a comma-separated string, since a map keyed by lowercase name would fail on duplicate keys.
    field_names = transform(
        map_keys("fields"), lambda name: replace(name, lit(","), lit(";"))
    )
    fields_df = with_payload_fields(df).select(
        *df.columns,
        col("fields").isNotNull().alias("_is_object"),
        lower(array_join(field_names, ",")).alias("_names"),
        map_values("fields").alias("_values"),
    )
    field_exprs = [
        f"get(_values, find_in_set('{name.lower()}', _names) - 1) AS `{name}`"
        for name in schema.names
    ]
    passthrough = [*df.columns, "_is_object"]
    typed_df = conform_to_schema_permissive(
        fields_df.selectExpr(*passthrough, *field_exprs), schema, keep=passthrough
    )

    bad_columns = nullif("bad_columns", lit(""))
    reason = when(~col("_is_object"), "not_an_object").when(
        bad_columns.isNotNull(), "bad_value"
    )
    return typed_df.select(
        *df.columns,
        *schema.names,
        reason.alias("reason"),
        bad_columns.alias("bad_columns"),
    )
