"""Minimizers: identical text windows select the same anchor regardless of position (Roberts et al., 2004)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playlens.llm.batches import run_start_mask

# Odd multiplier used for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_CHUNK = 1 << 16


class Segments(NamedTuple):
    """Runs of consecutive windows in one text that share the same anchor."""

    row: np.ndarray
    start: np.ndarray  # offset of the first window within its text
    windows: np.ndarray
    lead: np.ndarray  # byte offset of the anchor from the segment start
    anchor: np.ndarray  # hash of the anchor's bytes


def iter_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Segments]:
    """Yield segments that cover each ``window_size``-byte window once, one text at a time, chunking long texts.

    A window's anchor starts at its leftmost 8-byte word with the minimum hash and spans about a third of the window.
    Each text is segmented independently of the others.
    """
    for row in np.flatnonzero(np.diff(offsets) >= window_size).tolist():
        text = data[offsets[row] : offsets[row + 1]]
        for chunk_start in range(0, len(text) - window_size + 1, _WINDOWS_PER_CHUNK):
            starts, window_counts, anchor_offsets, anchor_hashes = (
                _segment_by_minimizer(
                    text[
                        chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1
                    ],
                    window_size,
                )
            )
            yield Segments(
                np.full(len(starts), row),
                starts + chunk_start,
                window_counts,
                anchor_offsets,
                anchor_hashes,
            )


def _segment_by_minimizer(text: np.ndarray, window_size: int) -> tuple[np.ndarray, ...]:
    anchor_words = max(1, window_size // 24)
    n_candidates = window_size - 8 * anchor_words + 1
    n_windows = len(text) - window_size + 1
    words = np.ndarray(len(text) - 7, "<u8", text, strides=1)

    # Compute the sliding-window minimum by doubling. Packing the position into the low bits also gives the argmin.
    minima = (words * _HASH_MULTIPLIER) >> 32 << 32 | np.arange(
        len(words), dtype=np.uint64
    )
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = np.flatnonzero(run_start_mask(minima[:n_windows]))
    anchor_positions = (minima[starts] & 0xFFFFFFFF).view(np.int64)
    anchor_hashes = hash_words(
        words[anchor_positions + 8 * np.arange(anchor_words)[:, None]]
    )
    return (
        starts,
        np.diff(starts, append=n_windows),
        anchor_positions - starts,
        anchor_hashes,
    )


def hash_words(words: np.ndarray) -> np.ndarray:
    """Return one hash per column of 64-bit words."""
    hashes = np.zeros(words.shape[1], np.uint64)
    for word in words:
        hashes = (hashes ^ hashes >> 29 ^ word) * _HASH_MULTIPLIER
    return hashes.view(np.int64)
