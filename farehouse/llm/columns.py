"""Column expressions on full document texts. All run in time linear in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def window_starts(items: Column, window_size: int) -> Column:
    """Return the zero-based start index of each sliding window of ``window_size`` items."""
    return when(
        size(items) >= window_size, sequence(lit(0), size(items) - window_size)
    ).otherwise(array())


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices from the text."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(window_starts(lines, 1), line_indices)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_indices) > 0, bind_once(split_lines(text), join_remaining_lines)
    ).otherwise(text)
