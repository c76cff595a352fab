"""Exact k-NN search over binary codes using incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments of about ``log2(rows)`` bits, each keying one hash table. A code that differs from
the query by more than ``r`` bits in every segment has a Hamming distance of at least ``m * (r + 1)``. The tables are
therefore probed at radius 0, 1, 2, ..., and a query is complete once its kth verified distance is below that bound.

Each table is partitioned into cells by the low bits of its key. A query is shuffled only to cells within its radius,
where the task enumerates flips of the remaining bits. Cells with too many rows or queries are split into tiles.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnan,
    lit,
    lpad,
    octet_length,
    posexplode,
    row_number,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from morrowatt.llm.arrays import expand_ranges, run_starts
from morrowatt.llm.corpus import bind_once
from morrowatt.llm.scale import (
    hash_bucket,
    long_array,
    lookup_join,
    reliable_checkpoint,
)

CANDIDATE_BATCH_SIZE = 1 << 21
CELL_KEY = ["segment", "cell"]
TILE = [*CELL_KEY, "row_part", "query_part"]
NEIGHBOR_SCHEMA = "query_id long, neighbor_id long, distance long"


def sign_code(vector: Column) -> Column:
    """Quantize a vector to one bit per dimension: 1 if positive, else 0 (including null and NaN). Null vectors stay null."""

    def encode_byte(index: Column) -> Column:
        values = [get(vector, 8 * index + bit) for bit in range(8)]
        bits = [
            when((value > 0) & ~isnan(value), 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        ]
        return lpad(F.hex(sum(bits)), 2, "0")

    byte_indices = sequence(
        lit(0), floor(greatest(size(vector) - 1, lit(0)) / 8).cast("int")
    )
    return when(
        vector.isNotNull(), unhex(array_join(transform(byte_indices, encode_byte), ""))
    )


def find_nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, tile_rows: int = 16384
) -> DataFrame:
    """Return the ``k`` nearest rows per query as ``query_id, rank, neighbor_id, distance``, breaking ties by smallest id.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Self-matches are included.
    Shorter codes are zero-padded. Rows and queries with a null id or code are dropped, and duplicate ids keep their
    smallest code. If there are fewer than ``k`` rows, all are returned. ``tile_rows`` controls task size and does not
    affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Only the k smallest ids per code can be returned, so further duplicates need not be indexed.
    duplicate_rank = row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = reliable_checkpoint(
        _clean_codes(rows)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k)
        .drop("copy")
    )
    queries = reliable_checkpoint(_clean_codes(queries))
    num_rows = rows.count()
    layout = _SegmentLayout.fitting(
        rows.union(queries).agg(F.max(octet_length("code"))).first()[0] or 1,
        num_rows,
        tile_rows,
    )
    entries = reliable_checkpoint(layout.cells(rows.select("id", layout.segments())))
    cell_sizes = reliable_checkpoint(
        entries.groupBy(CELL_KEY).agg(_tile_count(tile_rows).alias("row_parts"))
    )

    empty_neighbors = array().cast("array<struct<distance:long,neighbor_id:long>>")
    active = queries.select(
        col("id").alias("query_id"), layout.segments(), empty_neighbors.alias("best")
    )
    kth_distance = get("best", min(k, num_rows) - 1)["distance"] if num_rows else lit(0)
    completed = []
    for radius in itertools.count():
        probes = layout.probes(
            active.withColumn("bound", coalesce(kth_distance, lit(layout.bits))), radius
        )
        state = reliable_checkpoint(
            _merge_top_k(
                active, _search(entries, cell_sizes, probes, layout, k, tile_rows), k
            )
        )
        is_complete = coalesce(
            kth_distance < len(layout.widths) * (radius + 1), lit(False)
        )
        completed.append(state.filter(is_complete))
        active = state.filter(~is_complete)
        if active.count() == 0:
            break
    ranked = reduce(DataFrame.union, completed).select(
        "query_id", posexplode("best").alias("place", "found")
    )
    return ranked.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "found.neighbor_id",
        "found.distance",
    )


@dataclass(frozen=True)
class _SegmentLayout:
    """Segment widths in bits (aligned to hex digits) and the number of low bits used as the cell key."""

    widths: tuple[int, ...]
    cell_bits: int

    @classmethod
    def fitting(cls, code_bytes: int, num_rows: int, tile_rows: int) -> _SegmentLayout:
        num_digits = 2 * code_bytes
        max_segment_digits = min(8, max(2, math.ceil(math.log2(num_rows + 1) / 4)))
        num_segments = math.ceil(num_digits / max_segment_digits)
        widths = tuple(
            4 * ((num_digits + index) // num_segments) for index in range(num_segments)
        )
        return cls(
            widths, min(min(widths), (max(num_rows - 1, 0) // tile_rows).bit_length())
        )

    @property
    def bits(self) -> int:
        return sum(self.widths)

    def segments(self) -> Column:
        offsets = long_array(
            itertools.accumulate((width // 4 for width in self.widths), initial=0)
        ).cast("array<int>")

        def parse_segments(hex_code: Column) -> Column:
            indices = sequence(lit(0), lit(len(self.widths) - 1))
            parts = transform(
                indices,
                lambda i: substring(
                    hex_code, offsets[i] + 1, offsets[i + 1] - offsets[i]
                ),
            )
            return transform(parts, lambda part: conv(part, 16, 10).cast("long"))

        return bind_once(
            rpad(F.hex("code"), self.bits // 4, "0"), parse_segments
        ).alias("segments")

    def cells(self, codes_df: DataFrame) -> DataFrame:
        exploded = codes_df.select("*", posexplode("segments").alias("segment", "cell"))
        return exploded.withColumn("cell", col("cell") % (1 << self.cell_bits))

    def probes(self, queries: DataFrame, radius: int) -> DataFrame:
        """Replicate each query to all cells within ``radius``, with the ``flips`` left for the segment's other bits."""
        masks = np.concatenate(
            [
                _bit_flip_masks(self.cell_bits, num_flips)
                for num_flips in range(radius + 1)
            ]
        )
        replicated = self.cells(queries.drop("best")).withColumn(
            "mask", explode(long_array(masks.tolist()))
        )
        return replicated.withColumns(
            {
                "cell": col("cell").bitwiseXOR(col("mask")),
                "flips": radius - bit_count("mask"),
            }
        ).drop("mask")


def _clean_codes(codes_df: DataFrame) -> DataFrame:
    return (
        codes_df.select(col("id").cast("long"), "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _tile_count(tile_rows: int) -> Column:
    return ceil(count("*") / tile_rows).cast("int")


def _bit_flip_masks(num_bits: int, num_flips: int) -> np.ndarray:
    return np.fromiter(
        map(
            sum,
            itertools.combinations([1 << bit for bit in range(num_bits)], num_flips),
        ),
        np.int64,
    )


def _search(
    entries: DataFrame,
    cell_sizes: DataFrame,
    probes: DataFrame,
    layout: _SegmentLayout,
    k: int,
    tile_rows: int,
) -> DataFrame:
    tile_counts = reliable_checkpoint(
        probes.groupBy(CELL_KEY)
        .agg(_tile_count(tile_rows).alias("query_parts"))
        .join(cell_sizes, CELL_KEY)
    )

    def assign_tiles(
        df: DataFrame, id_column: str, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            lookup_join(df, tile_counts, CELL_KEY, [id_column])
            .withColumn(salt_column, hash_bucket(col(f"{salt_column}s"), id_column))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(f"{replica_column}s") - 1))
            )
            .drop("row_parts", "query_parts")
        )

    widths = layout.widths
    cell_bits = layout.cell_bits
    tiled_rows = assign_tiles(entries, "id", "row_part", "query_part")
    tiled_probes = assign_tiles(probes, "query_id", "query_part", "row_part")
    tiles = tiled_rows.groupBy(TILE).cogroup(tiled_probes.groupBy(TILE))
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, widths, cell_bits, k),
        NEIGHBOR_SCHEMA,
    )


def _search_tile(
    rows: pa.Table, probes: pa.Table, widths: tuple[int, ...], cell_bits: int, k: int
) -> pa.Table:
    """Look up each probe's buckets, compute full Hamming distances, and keep the top ``k`` within the query's bound."""
    results = [np.empty((3, 0), np.int64)]
    if len(rows) and len(probes):
        codes, query_codes = (
            t["segments"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            for t in (rows, probes)
        )
        segment = rows["segment"][0].as_py()
        key_bits = widths[segment] - cell_bits
        order = np.argsort(codes[:, segment])
        codes = codes[order]
        ids = rows["id"].to_numpy()[order]
        bucket_sizes = np.bincount(
            codes[:, segment] >> cell_bits, minlength=1 << key_bits
        )
        bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
        query_ids, bounds, flips = (
            probes[name].to_numpy() for name in ("query_id", "bound", "flips")
        )
        for num_flips in np.unique(flips[flips <= key_bits]):
            masks = _bit_flip_masks(key_bits, num_flips)
            probe_group = np.flatnonzero(flips == num_flips)
            batch_size = max(1, CANDIDATE_BATCH_SIZE // max(len(masks), codes.size))
            for probe_batch in np.split(
                probe_group, range(batch_size, len(probe_group), batch_size)
            ):
                buckets = (
                    (query_codes[probe_batch, segment] >> cell_bits)[:, None] ^ masks
                ).ravel()
                lookup_indices, row_indices = expand_ranges(
                    bucket_starts[buckets], bucket_sizes[buckets]
                )
                probe_indices = probe_batch[lookup_indices // len(masks)]
                distances = np.bitwise_count(
                    codes.take(row_indices, 0) ^ query_codes.take(probe_indices, 0)
                ).sum(axis=1, dtype=np.int64)
                within_bound = distances <= bounds[probe_indices]
                results.append(
                    _top_k_per_query(
                        np.stack(
                            [
                                query_ids[probe_indices[within_bound]],
                                distances[within_bound],
                                ids[row_indices[within_bound]],
                            ]
                        ),
                        k,
                    )
                )
    return pa.table(
        dict(zip(("query_id", "distance", "neighbor_id"), np.hstack(results)))
    )


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    starts = run_starts(candidates[0])
    return candidates[
        :,
        expand_ranges(
            starts, np.minimum(np.diff(starts, append=candidates.shape[1]), k)
        )[1],
    ]


def _merge_top_k(active: DataFrame, new_candidates: DataFrame, k: int) -> DataFrame:
    candidates = (
        active.select("query_id", inline("best")).unionByName(new_candidates).distinct()
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    nearest = (
        candidates.withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("query_id")
    )
    top_k = nearest.agg(
        sort_array(collect_list(struct("distance", "neighbor_id"))).alias("best")
    )
    return active.drop("best").join(top_k, "query_id", "left")
