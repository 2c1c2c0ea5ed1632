"""Brute-force reference implementations that compute the expected output of each operator."""

import re
import string
from collections import Counter, defaultdict

import numpy as np
import xxhash

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_substrings(texts, min_length):
    """Return the byte length, maximal removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_length]
        for text in encoded
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for text in encoded:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def remove_duplicate_lines(texts, min_lines):
    """Remove previously seen runs of lines and return (text, removed line count) pairs. Expects texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_number, line.strip(" \t\r\x0b\x0c"))
            for line_number, line in enumerate(lines)
            if words(line)
        ]
        removed = set()
        for start in range(len(non_blank_lines) - min_lines + 1):
            line_numbers, window = zip(*non_blank_lines[start : start + min_lines])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results.append((text and deduplicated_text, len(removed)))
    return results


def compute_quality_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text, shingle_size=4):
    tokens = words((text or "").translate(LOWER_CASE))
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, roots = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def hamming_components(fingerprints, max_distance):
    fingerprints = sorted(set(fingerprints))
    edges = [
        (a, b)
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def simhash_groups(rows, max_distance=4):
    """Return (id, unsigned fingerprint, smallest id in the near-duplicate group) for each row."""
    fingerprints = [simhash(row[1]) for row in rows]
    roots = hamming_components(fingerprints, max_distance)
    ids_by_root = defaultdict(list)
    for row, value in zip(rows, fingerprints):
        ids_by_root[roots[value]] += [] if row[0] is None else [row[0]]
    return [
        (row[0], value, min(ids_by_root[roots[value]], default=None))
        for row, value in zip(rows, fingerprints)
    ]


def tokenize_license_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )


def find_phrase_positions(text, phrases):
    tokens = tokenize_license_text(text)
    tokenized_phrases = [(phrase.split(), label) for phrase, label in phrases.items()]
    return sorted(
        (i, label)
        for i in range(len(tokens))
        for p, label in tokenized_phrases
        if tokens[i : i + len(p)] == p
    )


def find_template_blocks(text, templates, threshold):
    tokens, blocks = tokenize_license_text(text), []
    for template, label in templates.items():
        template_tokens = set(tokenize_license_text(template))
        stride = 1
        while stride < len(tokenize_license_text(template)):
            stride *= 2
        for start in range(0, len(tokens), stride):
            if (
                containment := len(
                    template_tokens.intersection(tokens[start : start + 2 * stride])
                )
                / len(template_tokens)
            ) >= threshold:
                blocks.append((start, label, containment))
    return sorted(blocks)


def find_nearest_neighbours(vectors, query_ids, k):
    """Return the top-k (id, cosine similarity) pairs for each query, given a mapping of ids to vectors."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    results = {}
    for query_id in query_ids:
        (query_index,) = np.flatnonzero(ids == query_id)
        scores = (matrix * matrix[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_index
        ][:k]
        results[query_id] = [(int(ids[i]), float(scores[i])) for i in top_indices]
    return results
