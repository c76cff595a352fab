"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

Symbol 0 is the string terminator and symbol ``b + 1`` encodes byte ``b``. Terminators sort by string index, so the
first rows of a BWT are the empty suffixes of its strings, in order. The merge follows Holt and McMillan (2014). As in
Egidi and Manzini (2017), it also computes the longest common prefix (LCP) array and skips rows whose order is final.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEED_SYMBOLS = 5
STRING_BITS = 64 - 8 * SEED_SYMBOLS
# Number of symbols packed into one 64-bit word.
WORD_SYMBOLS = 8
ROW_MASK = 2**32 - 1


class MergedBWT(NamedTuple):
    """A BWT and its LCP array: the common prefix length of each row's suffix and the previous row's."""

    symbols: np.ndarray
    common_prefixes: np.ndarray


def build_bwt(strings: list[bytes]) -> np.ndarray:
    """Build the BWT of one shard. Requires fewer than 2**24 strings, none containing the byte 0xFF."""
    symbols = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8) + np.uint8(1)
    return symbols[_build_suffix_array(symbols) - 1]


def merge_bwts(shards: list[np.ndarray]) -> MergedBWT:
    """Merge per-shard BWTs into the BWT of all their strings, in shard order, without needing the original text.

    The interleave maps each merged row to a shard row and is correct for the first ``depth`` symbols of every suffix.
    Each iteration extends the depth by one word: tied rows are re-sorted within their block by the previous rank of
    their successor, the suffix that starts one word later. The iteration that first separates two adjacent rows
    determines their LCP.
    """
    symbols = np.concatenate(shards)
    words, successors = _leading_words(shards)
    # Each shard's words are already sorted, so this only merges sorted runs.
    rows = np.argsort(words, kind="stable")
    last_words = words.take(rows)
    interleave = rows.copy()
    lcp = np.append(
        np.int32(0), _common_prefix_lengths(last_words[:-1], last_words[1:])
    )
    positions = np.arange(len(rows))
    is_boundary = lcp < WORD_SYMBOLS
    depth = WORD_SYMBOLS
    rank_by_row = np.empty_like(rows)
    row_by_rank = np.empty_like(rows)
    while len(
        tied := np.flatnonzero(~(is_boundary & np.append(is_boundary[1:], True)))
    ):
        blocks = np.cumsum(is_boundary.astype(np.int64))
        rank_by_row[rows] = np.arange(len(rows))
        rows = rows.take(tied)
        positions = positions.take(tied)
        is_boundary = is_boundary.take(tied)
        ranks = rank_by_row.take(successors.take(rows))
        row_by_rank[ranks] = rows
        ranks = np.sort(blocks.take(tied) << 32 | ranks) & ROW_MASK

        # Each row inherits its successor's last compared word and the resulting block id.
        rows = row_by_rank.take(ranks)
        last_words = last_words.take(ranks)
        blocks = blocks.take(ranks)
        splits = 1 + np.flatnonzero((blocks[1:] != blocks[:-1]) > is_boundary[1:])
        lcp[positions.take(splits)] = depth + _common_prefix_lengths(
            last_words.take(splits - 1), last_words.take(splits)
        )
        interleave[positions], is_boundary[splits] = rows, True
        depth += WORD_SYMBOLS
    return MergedBWT(symbols.take(interleave), lcp)


def recover_suffix_array(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Recover the suffix array from a BWT, as offsets into the concatenated strings including their terminators."""
    lf_mapping = _last_to_first_mapping(symbols)
    suffix_array = np.empty(len(symbols), np.intp)
    rows = np.arange(len(lengths))
    offsets = np.cumsum(lengths + 1) - 1
    while len(rows):
        suffix_array[rows] = offsets
        has_previous = symbols[rows] != 0
        rows = lf_mapping[rows[has_previous]]
        offsets = offsets[has_previous] - 1
    return suffix_array


def _leading_words(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's first word, zero-padded after a terminator, and the row of the suffix one word later."""
    offsets = np.cumsum([0, *map(len, shards)])
    successors = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    words = np.concatenate(shards).take(successors)
    while words.itemsize < WORD_SYMBOLS:
        next_words = words.take(successors) * (words.astype(np.uint8) != 0)
        words = (
            words.astype(f"u{2 * words.itemsize}") << 8 * words.itemsize | next_words
        )
        successors = successors.take(successors)
    return words, successors


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of words. Terminators never match each other."""
    mismatches = ((left ^ right).astype(">u8").view(np.uint8) != 0) | (
        left.astype(">u8").view(np.uint8) == 0
    )
    mismatches = mismatches.view("<u8")
    return (np.bitwise_count(~mismatches & (mismatches - 1)) >> 3).astype(np.int32)


def _last_to_first_mapping(symbols: np.ndarray) -> np.ndarray:
    """Return the LF mapping from each row to the row of the suffix that starts one symbol earlier."""
    lf_mapping = np.empty(len(symbols), np.intp)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    return lf_mapping


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    suffix_array = np.empty(len(symbols), np.intp)
    ranks = np.empty(len(symbols), np.intp)
    positions = tied = np.arange(len(symbols))
    keys, depth = _seed_keys(symbols), SEED_SYMBOLS
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[positions] = tied
        ranks[tied] = np.maximum.accumulate(positions * is_boundary[:-1])
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[unresolved]
        tied = tied[unresolved]
        keys = ranks[tied] << 32 | ranks[tied + depth]
        depth = 2 * depth
    return suffix_array


def _seed_keys(symbols: np.ndarray) -> np.ndarray:
    """Pack each suffix's leading symbols into a sort key. If they include a terminator, the string id breaks ties."""
    words = np.ndarray(len(symbols), ">u8", symbols.tobytes() + bytes(8), strides=(1,))
    keys = words.astype(np.uint64) >> STRING_BITS << STRING_BITS
    ends = np.flatnonzero(symbols == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    for suffix_len in range(SEED_SYMBOLS):
        string_ids = np.flatnonzero(lengths >= suffix_len)
        shift = 56 - 8 * suffix_len
        keys[ends[string_ids] - suffix_len] = keys[
            ends[string_ids] - suffix_len
        ] >> shift << shift | string_ids.astype(np.uint64)
    return keys
