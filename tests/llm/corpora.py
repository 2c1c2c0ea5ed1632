"""Small test corpora. All texts, ids and addresses are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "é",
    "ß",
    "sha",
    "Or",
    "ix",
    "語",
    "ve",
    "do",
    "pa",
    "Ün",
    "ze",
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = [
    *(
        "digest",
        "host",
        "owner",
        "row_id",
        "fingerprint",
        "root",
        "count",
        "words",
        "pattern",
        "start",
        "others",
    ),
    *(
        "kept",
        "n_words",
        "removed_lines",
        "removed_runs",
        "size",
        "copies",
        "slot",
        "shard",
        "labels",
        "ids",
    ),
]


def random_text(seed, n_words=60, words_per_line=12):
    """Generate lines of random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def edge_case_rows(long_text_words=60_000):
    """Return rows covering nulls in every column, blank and very long texts, duplicate ids and duplicate rows."""
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\x0b\x0c\n", None),
        (None, random_text(903), "b"),
        (None, random_text(904), None),
        (None, None, None),
        (905, random_text(905), "a"),
        (905, random_text(905), "a"),
        (906, random_text(906), "b"),
        (906, random_text(907), "b"),
        (-908, "one word only \x00 \x1c İ Σ 😀", "c"),
        (2**62, random_text(909, long_text_words), "c"),
    ]


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from the rows with the given number of partitions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' own columns, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    )


def normalize_row_order(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
