"""Minimizer sampling: select the suffixes a sparse suffix array needs to detect every long repeat.

The anchor of a ``length``-byte window is its minimizer: the position of the ``depth``-byte substring with the smallest
hash, leftmost on ties. Identical windows select the same bytes at the same offset, wherever they occur. So the anchor
suffixes, about two per ``length - depth`` bytes, share a ``depth``-byte prefix wherever a window repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.batches import is_run_start

# Sized so that a batch stays in the CPU cache and its positions fit in the low bits of a hash.
WINDOWS_PER_BATCH = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)
# 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays with one entry per anchor.

    ``row`` is the anchor's row index and ``place`` is its position. It is shared by ``windows`` consecutive
    windows, starting at position ``first``. Positions are byte offsets from the start of the batch.
    """

    row: np.ndarray
    place: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, depth: int
) -> Anchors:
    """Return the anchors of all windows that fall within a single text, as delimited by ``offsets``."""
    num_windows = max(len(data) - length + 1, 0)
    start_chunks = [np.empty(0, np.int64)]
    position_chunks = [np.empty(0, np.int64)]
    for chunk_offset in range(0, num_windows, WINDOWS_PER_BATCH):
        minimizers = _window_minimizers(
            data[chunk_offset : chunk_offset + WINDOWS_PER_BATCH + length - 1],
            length,
            depth,
        )
        run_starts = np.flatnonzero(is_run_start(minimizers))
        start_chunks.append(chunk_offset + run_starts)
        position_chunks.append(
            chunk_offset + (minimizers[run_starts] & POSITION_MASK).astype(np.int64)
        )
    starts = np.concatenate(start_chunks)
    positions = np.concatenate(position_chunks)
    starts = starts[is_run_start(positions)]
    positions = positions[is_run_start(positions)]

    row_idx = np.searchsorted(offsets, positions, side="right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:], offsets[row_idx + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[row_idx])
    in_bounds = starts < ends
    return Anchors(
        row_idx[in_bounds],
        positions[in_bounds],
        starts[in_bounds],
        (ends - starts)[in_bounds],
    )


def strings_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a matrix with one row of ``length`` bytes per start position."""
    return (
        sliding_window_view(data, length)[starts]
        if len(starts)
        else np.empty((0, length), np.uint8)
    )


def _window_minimizers(data: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return the minimum hash in each window, with its position packed into the low bits."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - depth + 1, np.uint64)
    for offset in (*range(0, depth - 8, 8), depth - 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    hashes &= ~POSITION_MASK
    hashes |= np.arange(len(hashes), dtype=np.uint64)

    covered, hashes_per_window = 1, length - depth + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
