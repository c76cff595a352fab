"""A prefilter for spans that may be duplicated in another document, with no false negatives.

Identical windows have the same minimizer, so a window whose minimizer occurs in no other document cannot occur in one
either. Every window of every text is checked; those that pass are only candidates and may be false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from morrowatt.llm.arrays import (
    PACKED_SCHEMA,
    pack_records,
    run_starts,
    rebatch_by_size,
    unpack_records,
)
from morrowatt.llm.corpus import IDENTITY_COLUMNS
from morrowatt.llm.minimizers import HASH_MULTIPLIER, minimizer_runs
from morrowatt.llm.scale import group_count

SLAB_BYTES = 4 << 20
TEXT_BYTES_PER_CELL = 8 << 20
# A run's position is its document key, first window and window count. Until it is filtered, a run also carries its
# minimizer and a flag for whether that minimizer is shared across documents.
POSITION_DTYPES = (np.int64, np.int32, np.int32)
RUN_DTYPES = (np.uint64, np.bool_, *POSITION_DTYPES)


def find_candidate_spans(
    texts: DataFrame, total_bytes: int, window_size: int
) -> DataFrame:
    """Return, per ``doc_key``, byte ranges of ``data`` (``stretches``) covering all windows found in another document.

    ``total_bytes`` is only used to size the tasks.
    """
    num_buckets = group_count(texts.sparkSession, total_bytes, TEXT_BYTES_PER_CELL)

    def partition_shared_runs_by_doc(packed_runs: pa.Table) -> pa.Table:
        minimizers, known_shared, *position_cols = unpack_records(
            packed_runs, RUN_DTYPES
        )
        order, is_shared, _ = _mark_shared(minimizers, position_cols[0], known_shared)
        position_cols = [column.take(order[is_shared]) for column in position_cols]
        return pa.Table.from_batches(
            [
                pack_records(
                    position_cols, _cell_of_document(position_cols[0], num_buckets)
                )
            ]
        )

    return (
        pack_minimizer_runs(texts, window_size, num_buckets)
        .groupBy("cell")
        .applyInArrow(partition_shared_runs_by_doc, PACKED_SCHEMA)
        .groupBy("cell")
        .applyInArrow(_merge_runs, "doc_key long, start int, windows int")
        .groupBy("doc_key")
        .agg(
            collect_list(
                struct("start", (col("windows") + window_size - 1).alias("length"))
            ).alias("stretches")
        )
    )


def pack_minimizer_runs(texts: DataFrame, window_size: int, cells: int) -> DataFrame:
    """Pack all minimizer runs into ``PACKED_SCHEMA`` rows, keyed by destination bucket (``cell``).

    A run's bucket depends on the other texts in its batch, so rows are sorted first. A retried task must assign the
    same buckets, since some downstream tasks may already have read the output of the first attempt.
    """
    # Long enough to make chance matches rare, and short enough for many windows to share a minimizer.
    gram = max(1, min(32, 2 * window_size // 3))

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "data", SLAB_BYTES):
            yield _partition_by_label(batch, window_size, gram, cells)

    return (
        texts.sortWithinPartitions(IDENTITY_COLUMNS)
        .select("doc_key", "data")
        .mapInArrow(partition_batches, PACKED_SCHEMA)
    )


def _partition_by_label(
    batch: pa.RecordBatch, window_size: int, gram: int, cells: int
) -> pa.RecordBatch:
    """Partition a batch's runs by minimizer.

    To avoid skew from common passages, a minimizer shared by documents in the batch sends only one run to its bucket.
    Its other runs are partitioned by document.
    """
    runs = minimizer_runs(batch["data"].to_pylist(), window_size, gram)
    doc_keys = batch["doc_key"].to_numpy().take(runs.text)
    order, is_shared, group_starts = _mark_shared(
        runs.label, doc_keys, np.zeros(len(doc_keys), bool)
    )
    columns = (
        runs.label,
        doc_keys,
        runs.start.astype(np.int32),
        (runs.stop - runs.start).astype(np.int32),
    )
    minimizers, *position_cols = (column.take(order) for column in columns)
    # Send the earliest run for determinism, since the sort order of ties differs between CPUs.
    earliest_run = np.repeat(
        np.minimum.reduceat(order, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    route_by_doc = is_shared & (order != earliest_run)
    bucket_ids = _cell_of_hash(minimizers, cells)
    bucket_ids[route_by_doc] = _cell_of_document(position_cols[0][route_by_doc], cells)
    return pack_records([minimizers, is_shared, *position_cols], bucket_ids)


def _mark_shared(
    minimizers: np.ndarray, doc_keys: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag runs whose minimizer occurs in multiple documents.

    Returns the indices that sort the runs by minimizer and, in that order, the flags and each minimizer's start offset.
    """
    order = np.argsort(minimizers)
    group_starts = run_starts(minimizers.take(order))
    doc_keys = doc_keys.take(order)
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    is_shared = np.zeros(len(group_starts), bool)
    is_shared[
        group_ids[
            known.take(order)
            | (doc_keys != doc_keys.take(group_starts).take(group_ids))
        ]
    ] = True
    return order, is_shared.take(group_ids), group_starts


def _merge_runs(packed_runs: pa.Table) -> pa.Table:
    doc_keys, starts, window_counts = unpack_records(packed_runs, POSITION_DTYPES)
    doc_idx, doc_keys = pd.factorize(doc_keys)
    starts = doc_idx << 32 | starts
    starts, stops = np.sort(starts), np.sort(starts + window_counts)
    gaps = starts[1:] > stops[:-1]
    starts = starts[np.append(True, gaps)]
    stops = stops[np.append(gaps, True)]
    return pa.table(
        {
            "doc_key": doc_keys[starts >> 32],
            "start": starts.astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
        }
    )


def _cell_of_hash(hashes: np.ndarray, cells: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(cells) >> 32).astype(np.min_scalar_type(cells))


def _cell_of_document(doc_keys: np.ndarray, cells: int) -> np.ndarray:
    return _cell_of_hash(doc_keys.astype(np.uint64) * HASH_MULTIPLIER, cells)
