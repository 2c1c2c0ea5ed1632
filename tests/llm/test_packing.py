"""Test that sequence packing preserves all tokens, fills context windows and groups related documents."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farehouse.llm.batches import binary_column, lengths_to_offsets
from farehouse.llm.bm25 import Bm25, InvertedIndex
from farehouse.llm.packing import pack_by_retrieval, assemble_sequences
from farehouse.llm.queries import training_vocabulary
from farehouse.llm.tokens import Vocabulary, tokenize
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    random_text,
    normalize_row_order,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return training_vocabulary()


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def concat_ids_by_group(pieces, group_cols, offset_col):
    """Concatenate the token ids of each group, asserting that its pieces are contiguous."""
    ids_by_group = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        key = tuple(piece[name] for name in group_cols)
        assert (
            piece[offset_col] == len(ids_by_group[key])
            and 4 * piece.length == len(piece.ids) > 0
        )
        ids_by_group[key] += np.frombuffer(piece.ids, "<u4").tolist()
    return ids_by_group


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    rng = random.Random(4)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85  ́̈aeAΣİ1'.😀語\x00",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
    ] + ["a bell \x07 rings"]
    byte_bpe_vocab = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=70_000
    )
    for vocab in (vocabulary, byte_bpe_vocab):
        rows = tokenize(
            create_df(spark, enumerate(texts), partitions=12), vocab
        ).collect()
        assert [
            np.frombuffer(row.ids, vocab.id_type).tolist() for row in sorted(rows)
        ] == encode_texts(vocab, texts)


def test_packs_each_token_once_and_fills_windows_with_edge_case_rows(spark, vocabulary):
    rows = [
        *((i, random_text(i, i % 90)) for i in range(200)),
        *[(7, random_text(7))] * 150,
        *edge_case_rows(20_000),
    ]
    pieces = pack_by_retrieval(
        with_conflicting_columns(create_df(spark, rows)),
        vocabulary,
        window=128,
        shard_tokens=30_000,
    ).collect()

    ids_by_document = concat_ids_by_group(
        pieces, ["doc_id", "doc_tokens", "row_id"], "start"
    )
    expected = [
        (row[0], len(ids), ids)
        for row, ids in zip(rows, encode_texts(vocabulary, [row[1] for row in rows]))
    ]
    assert normalize_row_order(
        (*key[:2], ids) for key, ids in ids_by_document.items()
    ) == normalize_row_order(expected)

    length_counts = Counter(
        map(len, concat_ids_by_group(pieces, ["sequence_id"], "offset").values())
    )
    assert max(length_counts) == 128
    assert length_counts.total() - length_counts[128] <= len(
        {piece.sequence_id >> 32 for piece in pieces}
    )
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7}) > 1


def test_each_window_contains_single_topic(spark, vocabulary):
    topics = [
        "cat dog horse cow sheep",
        "red green blue pink brown",
        "paris rome london berlin madrid",
    ]
    rng = random.Random(5)
    rows = [
        (i, " ".join([*rng.sample(topics[i % 3].split(), 4), "the", "of", "and"]))
        for i in range(48)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in pack_by_retrieval(
        create_df(spark, rows), vocabulary, window=32
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert list(map(len, topics_by_sequence.values())) == [1] * 12


def test_packs_duplicate_documents_into_different_windows(spark, vocabulary):
    rows = [
        (i, f"the {animal} sleeps")
        for i, animal in enumerate(["cat", "dog", "horse", "cow"])
    ] * 3
    doc_ids_by_sequence = defaultdict(list)
    for piece in pack_by_retrieval(
        create_df(spark, rows), vocabulary, window=16
    ).collect():
        doc_ids_by_sequence[piece.sequence_id].append(piece.doc_id)
    assert list(map(sorted, doc_ids_by_sequence.values())) == [[0, 1, 2, 3]] * 3


def test_index_scores_match_bm25_formula_for_common_and_rare_terms(spark):
    rng = np.random.default_rng(6)
    docs = [(rng.zipf(1.2, rng.integers(1, 200)) % 900).tolist() for _ in range(40)]
    lengths = np.array(list(map(len, docs)))
    ids = binary_column(np.concatenate(docs).astype("<u2"), lengths_to_offsets(lengths))
    bm25 = Bm25.fit(
        spark.createDataFrame([(value,) for value in ids.to_pylist()], "ids binary"),
        900,
        np.dtype("<u2"),
    )

    doc_freqs = Counter(term for doc in docs for term in set(doc))

    def score_term(term, doc):
        doc_freq = doc_freqs[term]
        term_freq = doc.count(term)
        idf = np.log(1 + (40 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / lengths.mean()))
        )

    query_indices = [3, lengths.argmax(), lengths.argmin()]
    expected = np.array(
        [
            [sum(score_term(term, doc) for term in set(docs[i])) for doc in docs]
            for i in query_indices
        ]
    )
    assert InvertedIndex(bm25.postings(ids)).scores(query_indices) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize(
    ("words", "sizes"), [(19, [(16, 16), (4, 4)]), (20, [(16, 16), (5, 16)])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary, words, sizes):
    pieces_df = pack_by_retrieval(
        create_df(spark, [(1, "cat " * words)]), vocabulary, window=16
    )
    rows = sorted(assemble_sequences(pieces_df, 16, pad_id=9).collect())
    assert [(row.n_tokens, len(row.ids) // 4) for row in rows] == sizes
    ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    assert ids == encode_texts(vocabulary, ["cat " * words])[0] + [9] * (
        len(ids) - words - 1
    )


def test_empty_table(spark, vocabulary):
    assert pack_by_retrieval(create_df(spark, []), vocabulary).collect() == []
