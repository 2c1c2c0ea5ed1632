"""Test that the filtered join in license scanning matches a brute-force comparison of all blocks and templates."""

import random
import textwrap

import pytest

from farehouse.llm.license_texts import PHRASES, TEMPLATES
from farehouse.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    random_text,
    normalize_row_order,
    with_conflicting_columns,
)


def assert_matches_brute_force(
    results, rows, templates=TEMPLATES, phrases=PHRASES, threshold=0.9
):
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.phrases)),
            list(map(tuple, row.blocks)),
        )
        for row in results
    ]
    expected = [
        (
            doc_id,
            len(brute_force.tokenize_license_text(text)),
            brute_force.find_phrase_positions(text, phrases),
            brute_force.find_template_blocks(text, templates, threshold),
        )
        for doc_id, text, *_ in rows
    ]
    assert normalize_row_order(actual) == normalize_row_order(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_random_texts_match_brute_force(spark, threshold):
    rng = random.Random(3)

    def generate_text(n_words):
        return " ".join(
            rng.choices(
                "abcdefghijklmnopqrstuvwxyz", weights=range(26, 0, -1), k=n_words
            )
        )

    templates = {
        generate_text(n_words): f"label{n_words % 4}" for n_words in range(1, 14)
    }
    phrases = {"a a": "twice", "b": "once"}
    rows = [(i, generate_text(rng.randrange(90))) for i in range(60)]
    results = scan_licenses(
        create_df(spark, rows),
        templates=templates,
        phrases=phrases,
        threshold=threshold,
    ).collect()
    assert_matches_brute_force(results, rows, templates, phrases, threshold)


def test_detects_license_notices_and_handles_edge_cases(spark):
    notice = next(text for text in TEMPLATES if text.startswith("Permission is hereby"))
    reworded = textwrap.fill(
        notice.replace("obtaining", "getting").upper(), 30, subsequent_indent="# "
    )
    rows = [
        (1, f"{random_text(1)}\n{reworded}\n{random_text(2)}"),
        (2, "Licensed under CC BY-NC 4.0. See the MIT_License, or cc\nby."),
        (3, "The mit licenseé and the apache licenses"),
        (4, "ends with cc"),
        (5, "by and by"),
        *edge_case_rows(),
    ]
    results = scan_licenses(
        with_conflicting_columns(create_df(spark, rows, partitions=1))
    ).collect()
    assert_matches_brute_force(results, rows)
    detections = {
        row.doc_id: (row.labels, row.score)
        for row in results
        if row.labels or row.score
    }
    assert detections == {1: (["mit"], 23 / 24), 2: (["cc-by", "cc-by-nc", "mit"], 1.0)}


def test_empty_table(spark):
    assert scan_licenses(create_df(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(create_df(spark, []), templates={"...": "none"})
