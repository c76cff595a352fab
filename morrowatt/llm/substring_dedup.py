"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus is too large for one task, so the suffixes are partitioned first:

1. Identical texts are indexed once, and a lossless prefilter skips content that provably occurs in no other document.
2. The rest is split into overlapping pieces whose windows share a minimizer, so all copies of a window land in the same
   bucket. Identical pieces are indexed once, and pieces with a skewed minimizer are split again using longer n-grams.
3. Each shard of a bucket sorts its own suffixes and shuffles only its BWT, one byte per suffix.
4. Each bucket's BWTs are merged by interleave refinement. Rows whose longest common prefix (LCP) reaches the window
   length form repeat intervals, and each window is assigned the smallest document id in its interval.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from morrowatt.llm.arrays import expand_ranges, run_starts, rebatch_by_size
from morrowatt.llm.bwt import merge_bwts, recover_suffix_array, build_bwt
from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    annotate,
    identity_columns,
    merge_spans,
    spans_or_empty,
    text_bytes,
    bind_once,
)
from morrowatt.llm.minimizers import minimizer_runs
from morrowatt.llm.repeat_screen import find_candidate_spans
from morrowatt.llm.scale import (
    ScratchSpace,
    group_count,
    hash_bucket,
    lookup_join,
    salted_join,
    reliable_checkpoint,
    total,
)

SLAB_BYTES = 2 << 20
MAX_PIECE_WINDOWS = 64
# A minimizer's pieces are split again once they exceed this multiple of the target bucket size.
BUCKET_OVERFILL_FACTOR = 4
TEXT_CODEC = "zstd"
PIECE_SCHEMA = "doc_key long, text_key long, start int, data binary, minimizer long"
DIGEST_COLUMNS = ["hash_a", "hash_b"]
SHARD_SCHEMA = "bucket int, symbols binary, pieces array<struct<hash_a:long,hash_b:long,length:int,first_doc:long>>"
FIRST_OCCURRENCE_SCHEMA = "hash_a long, hash_b long, low int, high int, first_doc long"


def remove_repeats(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 1 << 19, shards: int = 4
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal removed byte ranges, and ``kept``, the remaining bytes; a range may split a multi-byte
    character. Repeats are detected on the original input. Matches never cross document boundaries, and rows that share
    an id are not deduplicated against each other. Nothing is removed from null, empty or short texts; see ``corpus``
    for other edge cases. ``bucket_bytes`` and ``shards`` control task size and do not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(*identity_columns(), text_bytes().alias("data"))
    duplicates, remaining_bytes = _find_exact_duplicates(texts, window)
    originals = lookup_join(
        texts, duplicates, IDENTITY_COLUMNS, IDENTITY_COLUMNS, "left"
    ).filter(col("stop").isNull())
    with ScratchSpace(docs.sparkSession, "repeats") as scratch:
        with ScratchSpace(docs.sparkSession, "pieces") as piece_scratch:
            excerpts = _extract_excerpts(
                texts,
                piece_scratch.table(
                    find_candidate_spans(originals, remaining_bytes, window)
                ),
            )
            occurrences, pieces = _balanced_pieces(
                excerpts, window, BUCKET_OVERFILL_FACTOR * bucket_bytes, piece_scratch
            )
            shard_bwts = scratch.table(
                _build_shard_bwts(pieces, bucket_bytes, shards), TEXT_CODEC
            )
            locations = scratch.table(
                occurrences.select(
                    *IDENTITY_COLUMNS, col("start").alias("origin"), *_digest()
                )
            )
        merged = shard_bwts.groupBy("bucket").applyInArrow(
            lambda bucket: _merge_bucket(bucket, window), FIRST_OCCURRENCE_SCHEMA
        )
        spans = reliable_checkpoint(
            merge_spans(
                _find_duplicate_spans(locations, scratch.table(merged)).unionByName(
                    duplicates
                )
            )
        )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        removed = spans_or_empty(annotation["spans"])
        return {
            "removed": removed,
            "kept": bind_once(text_bytes(), lambda data: _remove_spans(data, removed)),
        }

    return annotate(docs, spans, build_output_columns)


def _find_exact_duplicates(texts: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return a full-text span for each duplicate of a text with a smaller id, and the total bytes of the other texts.

    Texts shorter than ``window`` are ignored. A duplicate never contains the first occurrence of a window, so excluding
    it from the index does not affect other documents.
    """
    digests = texts.select(
        *IDENTITY_COLUMNS,
        *_digest(),
        lit(0).alias("start"),
        octet_length("data").alias("stop"),
    )
    digests = reliable_checkpoint(digests).filter(col("stop") >= window)
    doc_ranges = digests.groupBy(DIGEST_COLUMNS).agg(
        F.min("doc_key").alias("first_doc"), F.max("doc_key").alias("last_doc")
    )
    joined = salted_join(
        digests,
        doc_ranges.filter("first_doc < last_doc"),
        DIGEST_COLUMNS,
        IDENTITY_COLUMNS,
    )
    duplicates = reliable_checkpoint(
        joined.filter("first_doc < doc_key")
        .select(*IDENTITY_COLUMNS, "start", "stop")
        .distinct()
    )
    return duplicates, total(digests, col("stop")) - total(duplicates, col("stop"))


def _extract_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            excerpt = substring(data, span["start"] + 1, span["length"])
            return struct(span["start"].alias("start"), excerpt.alias("data"))

        return transform("stretches", extract_span)

    candidate_texts = texts.join(candidates, "doc_key").dropDuplicates(IDENTITY_COLUMNS)
    return candidate_texts.select(
        *IDENTITY_COLUMNS, inline(bind_once(col("data"), extract_spans))
    )


def _balanced_pieces(
    excerpts: DataFrame, window: int, max_bytes: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return all piece occurrences and the distinct pieces, re-splitting any minimizer that exceeds ``max_bytes``.

    The final n-gram size equals the window size, at which point each minimizer represents a single window.
    """
    occurrences, pieces = [], []
    for ngram_size in sorted({max(1, window // 4), max(1, 7 * window // 8), window}):
        all_pieces = scratch.table(
            _split_into_pieces(excerpts, window, ngram_size), TEXT_CODEC
        )
        distinct = scratch.table(
            all_pieces.groupBy("minimizer", "data").agg(
                F.min("doc_key").alias("first_doc")
            ),
            TEXT_CODEC,
        )
        minimizer_sizes = distinct.groupBy("minimizer").agg(
            F.sum(octet_length("data")).alias("load")
        )
        oversized = reliable_checkpoint(minimizer_sizes.filter(col("load") > max_bytes))
        if ngram_size == window or oversized.isEmpty():
            occurrences.append(all_pieces)
            pieces.append(distinct)
            break
        all_pieces = lookup_join(
            all_pieces, oversized, ["minimizer"], [*IDENTITY_COLUMNS, "start"], "left"
        )
        distinct = lookup_join(distinct, oversized, ["minimizer"], ["data"], "left")
        occurrences.append(all_pieces.filter(col("load").isNull()).drop("load"))
        pieces.append(distinct.filter(col("load").isNull()).drop("load"))
        excerpts = all_pieces.filter(col("load").isNotNull())
    return reduce(DataFrame.unionByName, occurrences), reduce(
        DataFrame.unionByName, pieces
    )


def _split_into_pieces(excerpts: DataFrame, window: int, ngram_size: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "data", SLAB_BYTES):
            texts = batch["data"].to_pylist()
            runs = minimizer_runs(texts, window, ngram_size).at_most(MAX_PIECE_WINDOWS)
            bounds = zip(
                runs.text.tolist(),
                runs.start.tolist(),
                (runs.stop + window - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    **{key: batch[key].take(runs.text) for key in IDENTITY_COLUMNS},
                    "start": (batch["start"].to_numpy()[runs.text] + runs.start).astype(
                        np.int32
                    ),
                    "data": pa.array(
                        [
                            texts[text_idx][start:stop]
                            for text_idx, start, stop in bounds
                        ],
                        pa.binary(),
                    ),
                    "minimizer": runs.label.view(np.int64),
                }
            )

    return excerpts.select(*IDENTITY_COLUMNS, "start", "data").mapInArrow(
        split_batches, PIECE_SCHEMA
    )


def _build_shard_bwts(pieces: DataFrame, bucket_bytes: int, shards: int) -> DataFrame:
    num_buckets = group_count(
        pieces.sparkSession, total(pieces, octet_length("data")), bucket_bytes
    )
    piece_metadata = struct(
        *_digest(), octet_length("data").alias("length"), "first_doc"
    )
    sharded = pieces.select(
        hash_bucket(num_buckets, "minimizer").alias("bucket"),
        hash_bucket(shards, "first_doc").alias("shard"),
        piece_metadata.alias("piece"),
        "data",
    )
    return sharded.groupBy("bucket", "shard").applyInArrow(
        _build_bwt_for_shard, SHARD_SCHEMA
    )


def _build_bwt_for_shard(shard: pa.Table) -> pa.Table:
    pieces = shard["piece"].combine_chunks()
    piece_metadata = pa.StructArray.from_arrays(pieces.flatten(), pieces.type.names)
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "symbols": [build_bwt(shard["data"].to_pylist()).tobytes()],
            "pieces": pa.ListArray.from_arrays([0, len(shard)], piece_metadata),
        }
    )


def _merge_bucket(shards: pa.Table, window: int) -> pa.Table:
    """Return the smallest id of a document containing the windows in each ``[low, high)`` byte range of each piece."""
    merged = merge_bwts(
        [np.frombuffer(symbols, np.uint8) for symbols in shards["symbols"].to_pylist()]
    )
    pieces = shards["pieces"].combine_chunks().flatten()
    lengths = pieces.field("length").to_numpy().astype(np.int64)
    suffix_array = recover_suffix_array(merged.symbols, lengths)

    first_doc = np.repeat(pieces.field("first_doc").to_numpy(), lengths + 1)
    matches_previous = merged.common_prefixes >= window
    repeated_rows = np.flatnonzero(
        matches_previous | np.append(matches_previous[1:], False)
    )
    interval_starts = np.flatnonzero(~matches_previous[repeated_rows])
    min_doc_ids = np.minimum.reduceat(
        first_doc[suffix_array[repeated_rows]], interval_starts
    )
    first_doc[suffix_array[repeated_rows]] = np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(repeated_rows))
    )

    piece_idx, offset = expand_ranges(0, lengths - window + 1)
    first_doc = first_doc[(np.cumsum(lengths + 1) - lengths - 1)[piece_idx] + offset]
    run_start_idx = run_starts(piece_idx, first_doc)
    low = offset[run_start_idx]
    window_counts = np.diff(run_start_idx, append=len(piece_idx))
    return pa.table(
        {
            **{
                name: pieces.field(name).take(piece_idx[run_start_idx])
                for name in DIGEST_COLUMNS
            },
            "low": low.astype(np.int32),
            "high": (low + window_counts + window - 1).astype(np.int32),
            "first_doc": first_doc[run_start_idx],
        }
    )


def _find_duplicate_spans(
    locations: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    joined = salted_join(
        locations, first_occurrences, DIGEST_COLUMNS, [*IDENTITY_COLUMNS, "origin"]
    )
    return joined.filter(col("first_doc") < col("doc_key")).select(
        *IDENTITY_COLUMNS,
        (col("origin") + col("low")).alias("start"),
        (col("origin") + col("high")).alias("stop"),
    )


def _digest() -> list[Column]:
    """Return a 128-bit digest of a text or piece, used as the key to join back to its occurrences."""
    return [
        xxhash64(lit(seed), "data").alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], octet_length(data))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
