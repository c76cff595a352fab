"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit, so it matches either exactly or with that bit as a wildcard. Distinct fingerprints are therefore grouped
into blocks by segment value, blocks are joined on their single-wildcard variants, and candidate pairs are verified by
Hamming distance. Tasks emit only a spanning forest of the verified edges, avoiding quadratic output for large clusters.

With billions of texts, thousands share a segment value by chance. These skewed values are partitioned further: the
bits outside the segment are split into ``d + 1`` parts, and near-duplicates must match exactly in at least one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exists,
    explode,
    expr,
    getbit,
    inline,
    lit,
    nullif,
    sequence,
    size,
    struct,
)

from morrowatt.llm.arrays import expand_ranges, slice_by_cost
from morrowatt.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    MAX_DOC_ID,
    annotate,
    identity_columns,
    select_representatives,
    text_bytes,
)
from morrowatt.llm.scale import (
    ScratchSpace,
    hash_bucket,
    salted_join,
    reliable_checkpoint,
)

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
COMPARISON_BATCH_SIZE = 1 << 20
SKEW_SALT_BUCKETS = 32
SIGNATURE_KEY = ["mask", "wildcard", "value"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 256,
) -> DataFrame:
    """Add each text's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    All fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. A text shorter
    than a shingle counts as one shingle; a null or blank text has fingerprint zero and is matched normally. A component
    with only null ids has a null id; see ``corpus`` for other edge cases. ``block_size`` does not affect the result.
    """
    return annotate(
        docs,
        _find_components(docs, shingle_words, max_distance, block_size),
        lambda annotation: {
            "fingerprint": annotation["fingerprint"],
            "component_id": nullif(annotation["first"]["doc_key"], lit(MAX_DOC_ID)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 256,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, choosing one with the smallest id."""
    components = _find_components(docs, shingle_words, max_distance, block_size)
    return select_representatives(
        docs, components.filter(struct(*IDENTITY_COLUMNS) == col("first"))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the lower-cased shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[i : i + SHINGLE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 256
) -> DataFrame:
    """Return ``fingerprint, root`` for each non-root fingerprint, where the root is the smallest in its component."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _spanning_links(batch["members"], batch["others"], max_distance)

    with ScratchSpace(fingerprints.sparkSession, "signatures") as scratch:
        blocks = scratch.table(
            _build_blocks(
                _explode_segments(scratch.table(fingerprints.distinct()), max_distance),
                block_size,
            )
        )
        refined = scratch.table(
            _build_blocks(
                _refine_blocks(blocks.filter("crowded"), max_distance), block_size
            )
        )
        block_pairs = _regular_block_pairs(blocks.union(refined), max_distance).union(
            _skewed_block_pairs(refined, max_distance)
        )
        roots = connected_components(
            block_pairs.hint("rebalance").mapInArrow(verify_candidates, EDGE_SCHEMA)
        )
    return roots.withColumnRenamed("node", "fingerprint")


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each document identity with its ``fingerprint`` and ``first``, the smallest identity in its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["data"]],
                pa.int64(),
            )
            yield batch.select(IDENTITY_COLUMNS).append_column(
                "fingerprint", fingerprints
            )

    texts = docs.select(*identity_columns(), text_bytes().alias("data"))
    fingerprints = reliable_checkpoint(
        texts.mapInArrow(
            hash_texts, "doc_key long, text_key long, fingerprint long"
        ).distinct()
    )
    roots = link_fingerprints(
        fingerprints.select("fingerprint"), max_distance, block_size
    )
    with_roots = salted_join(
        fingerprints, roots, ["fingerprint"], IDENTITY_COLUMNS, "left"
    )
    with_roots = reliable_checkpoint(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(
        F.min(struct(*IDENTITY_COLUMNS)).alias("first")
    )
    return salted_join(with_roots, representatives, ["root"], IDENTITY_COLUMNS)


def _segments(max_distance: int) -> list[range]:
    num_segments = max_distance // 2 + 1
    return [
        range(64 * i // num_segments, 64 * (i + 1) // num_segments)
        for i in range(num_segments)
    ]


def _mask(bits: Iterable[int]) -> Column:
    return lit(np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()).cast(
        "long"
    )


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and segment, with the segment's bit range ``[low, high)`` and ``mask``."""
    segments = [
        struct(
            lit(bits.start).alias("low"),
            lit(bits.stop).alias("high"),
            _mask(bits).alias("mask"),
        )
        for bits in _segments(max_distance)
    ]
    return fingerprints.select("fingerprint", inline(array(*segments)))


def _refine_blocks(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per member and part of the bits outside its segment, extending ``mask`` to cover that part."""
    masks, num_parts = [], max_distance + 1
    for bits in _segments(max_distance):
        other_bits = [bit for bit in range(64) if bit not in bits]
        masks += lit(bits.start), array(
            *(_mask([*bits, *other_bits[i::num_parts]]) for i in range(num_parts))
        )
    members = blocks.select(explode("members").alias("fingerprint"), "low", "high")
    return members.withColumn(
        "mask", explode(array_distinct(create_map(*masks)[col("low")]))
    )


def _build_blocks(masked: DataFrame, block_size: int) -> DataFrame:
    """Group fingerprints into ``members`` by masked ``value``. Skewed (``crowded``) values span multiple blocks."""
    values = masked.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    key = ["low", "mask", "value"]
    skewed_keys = (
        values.groupBy(key)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = salted_join(
        values, skewed_keys, key, ["fingerprint"], "left"
    ).fillna(1, ["blocks"])
    block = hash_bucket(col("blocks"), "fingerprint").alias("block")
    return with_block_counts.groupBy(
        *key, "high", block, (col("blocks") > 1).alias("crowded")
    ).agg(collect_list("fingerprint").alias("members"))


def _wildcard_signatures(blocks: DataFrame, bit_value: int) -> DataFrame:
    """Return one signature per segment bit equal to ``bit_value``, clearing that bit and marking it as ``wildcard``."""
    return (
        blocks.withColumn("wildcard", explode(sequence("low", col("high") - 1)))
        .filter(getbit("value", col("wildcard")) == bit_value)
        .withColumn("value", expr("value & ~shiftleft(1L, wildcard)"))
    )


def _regular_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return self-pairs, plus matching pairs of blocks whose values differ by one bit and are not both skewed."""
    left, right = (
        _wildcard_signatures(blocks, bit).select(*SIGNATURE_KEY, "members", "crowded")
        for bit in (0, 1)
    )
    right = right.withColumnsRenamed({"members": "others", "crowded": "also_crowded"})
    matched = _join_blocks(left, right, SIGNATURE_KEY).filter(
        ~(col("crowded") & col("also_crowded")) & _has_near_pair(max_distance)
    )
    self_pairs = blocks.filter(size("members") > 1).select(
        "members", col("members").alias("others")
    )
    return self_pairs.union(matched.select("members", "others"))


def _skewed_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return matching pairs of skewed blocks whose values differ by at most one bit, salting the signature join."""
    skewed = blocks.filter("crowded")
    exact_signatures = skewed.withColumn("wildcard", lit(-1))
    left, right = (
        _wildcard_signatures(skewed, bit).unionByName(exact_signatures)
        for bit in (0, 1)
    )
    left = left.withColumn("lane", col("block") % SKEW_SALT_BUCKETS)
    right = right.select(
        *SIGNATURE_KEY,
        col("members").alias("others"),
        col("block").alias("other_block"),
        explode(sequence(lit(0), lit(SKEW_SALT_BUCKETS - 1))).alias("lane"),
    )
    is_canonical_pair = (col("wildcard") >= 0) | (col("block") < col("other_block"))
    matched = _join_blocks(left, right, [*SIGNATURE_KEY, "lane"]).filter(
        is_canonical_pair & _has_near_pair(max_distance)
    )
    return matched.select("members", "others")


def _join_blocks(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Force a sort-merge join to prevent a broadcast.

    Spark estimates the size of the exploded variants from the stored blocks, which can be hundreds of times smaller.
    """
    return left.join(right.hint("merge"), keys)


def _has_near_pair(max_distance: int) -> Column:
    return exists(
        "members",
        lambda x: exists(
            "others", lambda y: bit_count(x.bitwiseXOR(y)) <= max_distance
        ),
    )


def _spanning_links(
    members: pa.ListArray, others: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    left = members.values.to_numpy()
    right = others.values.to_numpy()
    left_offsets = members.offsets.to_numpy()
    right_offsets = others.offsets.to_numpy()
    right_sizes = np.diff(right_offsets).astype(np.int64)
    comparison_counts = np.diff(left_offsets) * right_sizes
    for chunk in slice_by_cost(comparison_counts, COMPARISON_BATCH_SIZE):
        pair_idx, comparison_idx = expand_ranges(0, comparison_counts[chunk])
        row, column = np.divmod(comparison_idx, right_sizes[chunk][pair_idx])
        src = left[left_offsets[chunk][pair_idx] + row]
        dst = right[right_offsets[chunk][pair_idx] + column]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        yield build_star_edges(src[is_match], dst[is_match])
