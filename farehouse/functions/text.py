"""Expressions that build or normalise strings."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat_ws,
    length,
    lower,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    translate,
    trim,
    when,
)

from farehouse.functions import ColumnOrName


def sql_string_literal(text: str) -> str:
    """Quote a string as a Spark SQL literal. Dollar signs are also escaped to prevent variable substitution."""
    return (
        "'"
        + text.translate({ord(char): f"\\u{ord(char):04x}" for char in "\\'$"})
        + "'"
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def concat_sorted_distinct(values: ColumnOrName) -> Column:
    """Aggregate distinct values into a comma-separated string in code point order, or null if there are none.

    Intended for columns with low cardinality per group.
    """
    distinct = collect_set(values)
    return when(size(distinct) > 0, array_join(sort_array(distinct), ","))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate`` and gives the same result for ASCII-only strings.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def mask_sql_literals(statement: ColumnOrName) -> Column:
    """Replace each string, number or list of literals in a SQL statement with ``?`` and collapse whitespace."""
    masked = regexp_replace(statement, r"'[^']*'|[0-9]+", "?")
    normalised = trim(regexp_replace(masked, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
    # Use a character class because a repeated group overflows the stack on very long lists.
    return regexp_replace(normalised, r"\?[?,. ]*\?", "?")
