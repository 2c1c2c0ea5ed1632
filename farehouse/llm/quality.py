"""Quality filtering: per-document text signals and removal of boilerplate lines repeated within a host.

Uses only built-in Spark functions. Lines are counted by hash, so the full text is shuffled only
if the caller selects the cleaned text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from farehouse.llm.columns import (
    WORD,
    bind_once,
    split_lines,
    window_starts,
    remove_lines,
    split_words,
)
from farehouse.llm.rows import (
    KEY,
    join_results,
    join_summary,
    select_keyed_texts,
    named,
    text_or_empty,
)
from farehouse.session import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def evaluate_quality(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_line_docs: int = 4,
    max_line_share: float = 0.01,
    max_removed_pct: int = 50,
    min_words: int = 50,
    max_repeat_pct: int = 50,
) -> DataFrame:
    """Remove boilerplate lines from each row's text and add quality signals and pass/fail flags.

    A line is boilerplate if it appears in more than ``max_line_docs`` of a host's documents and in more than
    ``max_line_share`` of them. Line matching ignores case, spacing and digit values.
    Identical texts, including duplicate rows, count as one document; deduplication is a separate step.

    Adds these columns, replacing any existing columns of the same name:

    - the :func:`text_signals` of the original text;
    - ``removed_lines`` (zero-based line numbers) and ``n_removed_words``;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent in repeated n-grams;
    - ``kept``: passed the base checks and had at most ``max_removed_pct`` percent of its words removed.

    Null text stays null and, like empty text, has zero words. Lines with no words are never removed.
    A null host is treated as its own host, ids may be null or duplicated, and empty input returns no rows.
    """
    removed = _find_boilerplate(
        select_keyed_texts(docs, id_col, text_col, host=host_col),
        max_line_docs,
        max_line_share,
    )
    # Use a generator so the signals are computed once, before the join, regardless of downstream filters.
    with_signals = docs.drop(*SIGNALS).select(
        "*", inline(array(text_signals(text_or_empty(text_col))))
    )
    line_numbers = coalesce("removed_lines", array())
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_pct * n_words
    )
    return join_results(with_signals, removed, id_col, text_col, host_col).withColumns(
        {
            text_col: remove_lines(named(text_col), line_numbers),
            "removed_lines": line_numbers,
            "n_removed_words": n_removed,
            "base_failed": failed,
            "kept": ~failed & (100 * n_removed <= max_removed_pct * n_words),
        }
    )


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for a non-null text column.

    The fields count words (``n_words``), code points in words (``word_chars``), markup-like characters
    (``n_symbols``), lines that contain a word and duplicate an earlier line (``n_dup_lines``), and words
    covered by a trigram that occurs more than once in the text (``n_repeat_words``).
    """
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))

    def build_signals(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL)),
            bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            _count_repeated_words(words),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(SIGNALS, counts, strict=True)
            )
        )

    return bind_once(split_words(text), build_signals)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash first so only the few hash matches are compared as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed = transform(
        window_starts(words, REPEAT_WINDOW),
        lambda i: shiftleft(xxhash64(*get_ngram(i)), 32) + i,
    )
    candidates = _find_duplicates_by_key(packed, lambda item: shiftright(item, 32))
    repeats = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda item: item["words"]
    )
    positions = transform(
        repeats, lambda item: sequence(item["start"], item["start"] + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(get(ordered, i - 1)))
            | (key(item) == key(get(ordered, i + 1))),
        )

    return bind_once(sort_array(items), filter_adjacent_duplicates)


def _find_boilerplate(texts: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each document that has boilerplate."""
    texts = texts.withColumn("host", xxhash64("host"))

    def summarise(words: Column) -> Column:
        normalised = regexp_replace(lower(array_join(words, " ")), "[0-9]", "0")
        return struct(xxhash64(normalised).alias("line"), size(words).alias("words"))

    exploded = texts.select(
        *KEY, "host", posexplode(split_lines(col("text"))).alias("number", "raw")
    )
    hashed = exploded.select(
        *KEY,
        "host",
        "number",
        inline(array(bind_once(split_words(col("raw")), summarise))),
    )
    lines = materialize(hashed, "line-hashes")

    doc_count = count_distinct("digest")
    host_counts = (
        lines.filter("number = 0").groupBy("host").agg(doc_count.alias("host_docs"))
    )
    line_counts = (
        lines.filter("words > 0").groupBy("host", "line").agg(doc_count.alias("docs"))
    )
    frequent_lines = join_summary(
        line_counts.filter(col("docs") > max_docs), host_counts, ["host"]
    )
    frequent_lines = frequent_lines.filter(
        col("docs") > max_share * col("host_docs")
    ).select("host", "line")

    boilerplate = join_summary(lines, frequent_lines, ["host", "line"], "left_semi")
    per_doc = boilerplate.groupBy(*KEY).agg(
        sort_array(collect_set(struct("number", "words"))).alias("found")
    )
    n_words = aggregate("found.words", lit(0).cast("long"), lambda acc, x: acc + x)
    return per_doc.select(
        *KEY,
        col("found.number").alias("removed_lines"),
        n_words.alias("n_removed_words"),
    )
