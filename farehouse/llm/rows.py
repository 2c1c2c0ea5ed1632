"""Helpers for keying documents and joining operator results back to the input rows.

Operators work on narrow rows keyed by ``(doc_id, digest)``, where the digest is a content hash.
This distinguishes rows with duplicate or null ids, so only identical rows share a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from farehouse.session import materialize

KEY = ("doc_id", "digest")


def named(name: str, side: str | None = None) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    quoted = "`" + name.replace("`", "``") + "`"
    return col(f"{side}.{quoted}" if side else quoted)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(named(name), lit(""))


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: str
) -> DataFrame:
    """Select each row's key and ``text``, plus ``extra_cols`` (alias=column), which are included in the digest."""
    return docs.select(
        named(id_col).cast("long").alias("doc_id"),
        _digest([text_col, *extra_cols.values()]).alias("digest"),
        text_or_empty(text_col).alias("text"),
        *(named(column).alias(name) for name, column in extra_cols.items()),
    )


def corpus_order(*tiebreak_cols: str) -> Column:
    """Return a sort key that orders keyed rows by id (nulls last), then digest, then ``tiebreak_cols``."""
    return struct(isnull("doc_id").alias("unnamed"), *KEY, *tiebreak_cols)


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, *content_cols: str
) -> DataFrame:
    """Left join ``results`` to ``docs`` on the document key. Result columns replace input columns of the same name."""
    result_cols = [name for name in results.columns if name not in KEY]
    digest_col = unique_column_name(docs, "digest")
    # Hash before the join to keep the text out of the shuffle unless the caller selects it.
    keyed = docs.select("*", _digest(content_cols).alias(digest_col)).alias("docs")
    same_id = named(id_col, "docs").cast("long").eqNullSafe(named("doc_id", "results"))
    same_content = named(digest_col, "docs") == named("digest", "results")
    joined = keyed.join(results.alias("results"), same_id & same_content, "left")
    input_cols = [named(name, "docs") for name in docs.drop(*result_cols).columns]
    return joined.select(*input_cols, *(named(name, "results") for name in result_cols))


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate of itself that has one row per key, tolerating skewed join keys.

    A direct join to the aggregate would process each key in a single task. Materializing it first lets adaptive
    query execution split hot keys, and Spark broadcasts it only if its actual size is small enough.
    """
    return df.join(materialize(summary, "summary"), list(on), how)


def _digest(columns: Sequence[str]) -> Column:
    values = [named(name) for name in columns]
    return xxhash64(*values, *(value.isNull() for value in values))
