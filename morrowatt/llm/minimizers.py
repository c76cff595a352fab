"""Compute a minimizer for every sliding window of a text.

A window's minimizer is the smallest hash of any ``gram`` consecutive bytes in it. Identical windows have the same
minimizer regardless of position, and adjacent windows usually share one, so the result is run-length encoded.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from morrowatt.llm.arrays import expand_ranges

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed per tile, small enough to fit in the CPU cache.
TILE = 1 << 15


class MinimizerRuns(NamedTuple):
    """Runs of windows sharing the minimizer ``label``, at ``start <= offset < stop`` in the text at index ``text``."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    label: np.ndarray

    def at_most(self, windows: int) -> MinimizerRuns:
        run_idx, chunk_idx = expand_ranges(0, -((self.start - self.stop) // windows))
        start = self.start[run_idx] + chunk_idx * windows
        return MinimizerRuns(
            self.text[run_idx],
            start,
            np.minimum(start + windows, self.stop[run_idx]),
            self.label[run_idx],
        )


def minimizer_runs(texts: list[bytes], window_size: int, gram: int) -> MinimizerRuns:
    """Return runs covering every window of every text exactly once, with labels uniformly distributed over 64 bits."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    boundaries, minimizers = _find_minimizer_changes(b"".join(texts), window_size, gram)
    text_starts = np.cumsum(lengths) - lengths
    window_stops = text_starts + lengths - window_size + 1
    first_run = np.searchsorted(boundaries, text_starts, "right") - 1
    text_idx, run_idx = expand_ranges(
        first_run,
        np.where(
            window_stops > text_starts,
            np.searchsorted(boundaries, window_stops) - first_run,
            0,
        ),
    )
    text_starts = text_starts[text_idx]
    start = np.maximum(boundaries[run_idx], text_starts)
    stop = np.minimum(boundaries[run_idx + 1], window_stops[text_idx])
    return MinimizerRuns(
        text_idx,
        start - text_starts,
        stop - text_starts,
        minimizers[run_idx] * HASH_MULTIPLIER,
    )


def _find_minimizer_changes(
    data: bytes, window_size: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run, with the window count appended as a sentinel, and each run's minimizer."""
    num_windows = max(len(data) - window_size + 1, 0)
    uint64_words = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    boundaries = []
    minimizers = [np.empty(0, np.uint64)]
    for tile_start in range(0, num_windows, TILE):
        offset = max(tile_start - 1, 0)
        min_hashes = _window_min_hashes(
            uint64_words[
                offset : min(tile_start + TILE, num_windows) + window_size - 1
            ].copy(),
            window_size,
            gram,
        )
        change_idx = np.flatnonzero(
            np.concatenate(([tile_start == 0], min_hashes[1:] != min_hashes[:-1]))
        )
        boundaries.append(change_idx + offset)
        minimizers.append(min_hashes[change_idx])
    return np.concatenate([*boundaries, [num_windows]]), np.concatenate(minimizers)


def _window_min_hashes(
    uint64_words: np.ndarray, window_size: int, gram: int
) -> np.ndarray:
    if gram < 8:
        uint64_words &= np.uint64(256**gram - 1)
    uint64_words *= HASH_MULTIPLIER
    uint64_words ^= uint64_words >> np.uint64(32)
    hashes = (
        uint64_words[max(gram - 8, 0) :][: len(uint64_words) - gram + 1]
        * HASH_MULTIPLIER
    )
    for offset in range(0, gram - 8, 8):
        hashes ^= uint64_words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    grams_covered = 1
    grams_per_window = window_size - gram + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered += step
    return hashes
