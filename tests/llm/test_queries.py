"""Test the jobs on the sample tables against the brute-force implementations and their reference SQL."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farehouse.llm import queries
from farehouse.llm.license_texts import PHRASES, TEMPLATES
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, random_text
from tests.support import assert_matches_sql


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()


def collect_sorted_rows(result_df, expected_schema):
    assert [
        f"{name} {dtype}" for name, dtype in result_df.dtypes
    ] == expected_schema.split(", ")
    return sorted(result_df.collect())


@pytest.fixture(scope="module")
def texts(small):
    documents = table(small, "documents")
    return dict(sorted(zip(documents["doc_id"], documents["text"])))


@pytest.fixture(scope="module")
def repetitive(tmp_path_factory):
    """Write synthetic documents and pages with duplicates, blank texts and a common footer, and return the directory."""
    footer = random_text(0, 48)
    texts = [
        f"{random_text(i, 5 * i)}\nPage {i}  of 99\n\n{footer if i % 4 else footer.upper()}"
        for i in range(1, 40)
    ]
    texts += [text for _, text, _ in edge_case_rows(3000)] + texts[:5]
    data_dir = tmp_path_factory.mktemp("repetitive")
    ids = range(len(texts))
    sources = [("a", "b", None)[i % 3] for i in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "source": sources}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": sources, "html": texts}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium", "repetitive"])
@pytest.mark.parametrize(
    "job",
    [queries.quality_verdicts, queries.repeated_line_removal, queries.archived_pages],
)
def test_job_matches_reference_sql(request, spark, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), job, data_dir)


def test_repeated_string_removal(spark, small, texts):
    reference = zip(texts, brute_force.remove_duplicate_substrings(texts.values(), 200))
    expected = [
        (
            doc_id,
            n,
            n - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (n, spans, remaining) in reference
    ]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert (
        collect_sorted_rows(queries.repeated_string_removal(spark, small), schema)
        == expected
    )


def test_repeated_line_removal(spark, small, texts):
    rows = sorted(queries.repeated_line_removal(spark, small).collect())
    assert [
        (row.text, row.n_removed_lines) for row in rows
    ] == brute_force.remove_duplicate_lines(texts.values(), 3)


def test_shard_placement(spark, small, texts):
    rows = sorted(queries.shard_placement(spark, small, shards=8).collect())
    assert [(row.doc_id, row.n_bytes) for row in rows] == [
        (doc_id, len(text.encode())) for doc_id, text in texts.items()
    ]
    assert {row.shard for row in rows} == set(range(8))


def test_license_findings(spark, small, texts):
    expected = []
    for doc_id, text in texts.items():
        phrase_matches, block_matches = brute_force.find_phrase_positions(
            text, PHRASES
        ), brute_force.find_template_blocks(text, TEMPLATES, 0.9)
        position_range = (
            (phrase_matches[0][0], phrase_matches[-1][0])
            if phrase_matches
            else (None, None)
        )
        labels = (
            ",".join(sorted({match[1] for match in matches}))
            for matches in (phrase_matches, phrase_matches + block_matches)
        )
        score = max(
            [float(bool(phrase_matches)), *(block[2] for block in block_matches)]
        )
        expected.append(
            (
                doc_id,
                len(brute_force.tokenize_license_text(text)),
                len(phrase_matches),
                *position_range,
                *labels,
                score,
            )
        )
    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    schema += "base_labels string, labels string, score double"
    assert (
        collect_sorted_rows(queries.license_findings(spark, small), schema) == expected
    )


def test_packed_pieces(spark, small, texts):
    tokenizer = Tokenizer.from_str(queries.training_vocabulary().definition)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(queries.packed_pieces(spark, small).collect()):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 2048 * (len(sequence_lengths) - 1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_neighbours(spark, data_root, scale):
    embeddings = table(data_root / scale, "embeddings")
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    ground_truth = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = collect_sorted_rows(
        queries.nearest_neighbours(spark, str(data_root / scale)), schema
    )
    assert len(rows) == 5 * len(ground_truth)
    assert (
        np.mean([(row.vec_id, row.score) in ground_truth[row.query_id] for row in rows])
        >= 0.9
    )


def test_source_mixture(spark, medium):
    documents = table(medium, "documents")
    sources = dict(zip(documents["doc_id"], documents["source"]))
    word_counts = {
        doc_id: len(brute_force.words(text))
        for doc_id, text in zip(documents["doc_id"], documents["text"])
    }
    schema = "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, copies int"
    rows = collect_sorted_rows(queries.source_mixture(spark, medium), schema)
    assert [row[:2] for row in rows] == sorted(word_counts.items())

    targets = []
    for source in sorted(set(sources.values())):
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.02
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
        targets.append((source_rows[0].target, 3 * source_rows[0].source_size))
    assert sum(target for target, _ in targets) == pytest.approx(
        sum(word_counts.values())
    )
    unit_weight_target, _ = targets[2]
    for (target, cap), weight in zip(targets, cycle([5, 2, 1])):
        assert target == pytest.approx(min(cap, unit_weight_target * weight))


def test_quality_verdicts(spark, small, texts):
    rows = sorted(queries.quality_verdicts(spark, small).collect())
    assert [row[:6] for row in rows] == [
        (doc_id, *brute_force.compute_quality_signals(text))
        for doc_id, text in texts.items()
    ]
    assert np.mean([row.kept for row in rows if not row.base_failed]) > 0.98


def test_archived_pages(spark, small):
    pages = table(small, "pages")
    first_id_by_html = {}
    expected = []
    for page_id, html in sorted(zip(pages["page_id"], pages["html"])):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_fields = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest, *record_fields))
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    assert collect_sorted_rows(queries.archived_pages(spark, small), schema) == expected


def test_simhash_groups(spark, small, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.simhash_groups(
            list(texts.items())
        )
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert collect_sorted_rows(queries.simhash_groups(spark, small), schema) == expected
