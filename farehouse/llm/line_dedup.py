"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

The minimum hash in each sliding window of lines is a fingerprint. Two identical runs at least one window long
are guaranteed to share a fingerprint, so only the positions of shared fingerprints need to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farehouse.llm.columns import (
    WHITE_SPACE,
    bind_once,
    split_lines,
    window_starts,
    remove_lines,
)
from farehouse.llm.rows import (
    KEY,
    join_results,
    corpus_order,
    join_summary,
    select_keyed_texts,
    named,
)
from farehouse.session import materialize


def drop_repeated_runs(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = 3,
) -> DataFrame:
    """Remove from each text any run of at least ``min_lines`` lines that occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same text. Runs are matched against the
    original input, so the first occurrence of every line is kept. Lines are trimmed and compared by 64-bit hash.
    Blank lines neither count towards nor interrupt a run, and are removed along with a run that encloses them.

    Returns every input row, adding ``removed_runs``, the first and last line number (0-based) of each maximal
    removed run, and ``n_removed_lines``. Existing columns with these names are replaced. Null and empty texts
    are unchanged. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the
    same id and text are treated as one document and get the same result. An empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    texts = select_keyed_texts(docs, id_col, text_col)
    fingerprints = materialize(
        texts.select(*KEY, inline(_winnow(col("text"), min_lines))), "line-fingerprints"
    )
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = join_summary(
        fingerprints, shared_fingerprints, ["fingerprint"], "left_semi"
    )
    runs = materialize(_extend_matches(matches, min_lines), "line-runs")

    # Compare each run only with its first occurrence to avoid a pairwise join on frequent runs.
    position = corpus_order("first")
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min(position).alias("earliest"), count("*").alias("places"))
        .filter("places > 1")
    )
    duplicate_runs = join_summary(runs, first_occurrences, ["run"]).filter(
        position > col("earliest")
    )
    windows = duplicate_runs.groupBy(*KEY).agg(
        sort_array(collect_set(struct("first", "last"))).alias("windows")
    )
    removals = windows.select(
        *KEY, _merge_windows(col("windows")).alias("removed_runs")
    )

    removed_runs = coalesce("removed_runs", array())
    removed_line_numbers = flatten(
        transform(removed_runs, lambda run: sequence(run["first"], run["last"]))
    )
    return join_results(docs, removals, id_col, text_col).withColumns(
        {
            text_col: remove_lines(named(text_col), removed_line_numbers),
            "removed_runs": removed_runs,
            "n_removed_lines": size(removed_line_numbers).cast("long"),
        }
    )


def _winnow(text: Column, window_size: int) -> Column:
    """Return a text's fingerprints, each with the hashes and line numbers of the lines within one window of it."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(WHITE_SPACE))
        return when(
            trimmed != "",
            struct(xxhash64(trimmed).alias("hash"), line_number.alias("number")),
        )

    def select_fingerprints(lines: Column) -> Column:
        def find_min_hash_index(start: Column) -> Column:
            window = F.slice(lines, start + 1, window_size)["hash"]
            return start + array_position(window, array_min(window)).cast("int") - 1

        def attach_context(index: Column) -> Column:
            n_preceding = least(index, lit(window_size - 1))
            context = F.slice(lines, index - n_preceding + 1, n_preceding + window_size)
            return struct(
                lines[index]["hash"].alias("fingerprint"), context.alias("around")
            )

        return transform(
            array_distinct(
                transform(window_starts(lines, window_size), find_min_hash_index)
            ),
            attach_context,
        )

    return bind_once(
        array_compact(transform(split_lines(text), hash_line)), select_fingerprints
    )


def _extend_matches(matches: DataFrame, window_size: int) -> DataFrame:
    """Expand each matched fingerprint into every full window in which it is the minimum hash."""
    context = col("around")
    windows = transform(
        window_starts(context, window_size),
        lambda start: F.slice(context, start + 1, window_size),
    )
    candidates = matches.select(*KEY, "fingerprint", explode(windows).alias("lines"))
    return candidates.filter(array_min("lines.hash") == col("fingerprint")).select(
        *KEY,
        col("lines.hash").alias("run"),
        array_min("lines.number").alias("first"),
        array_max("lines.number").alias("last"),
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent line windows into maximal runs. The windows must be sorted."""

    def has_gap(previous: Column, following: Column) -> Column:
        return coalesce(previous["last"] + 1 < following["first"], lit(True))

    run_starts = F.filter(
        windows, lambda window, i: has_gap(get(windows, i - 1), window)
    )
    run_ends = F.filter(windows, lambda window, i: has_gap(window, get(windows, i + 1)))
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )
