"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode, when

from morrowatt.llm.scale import salted_join, reliable_checkpoint

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return one row per non-root ``node``, with the smallest node in its component as ``root``.

    ``edges`` follows ``EDGE_SCHEMA`` and is treated as undirected. Each iteration contracts edges within partitions,
    then applies a small-star and a large-star step (Kiveris et al., 2014), so even a chain converges in a logarithmic
    number of iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, buffer)) > 2 * edges_per_task:
                yield _contract_edges(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _contract_edges(buffer)

    while True:
        edges = reliable_checkpoint(edges)
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = reliable_checkpoint(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _large_star(reliable_checkpoint(_small_star(edges)))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal ``EDGE_SCHEMA`` batch that links each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its smallest neighbour."""
    joined = salted_join(edges, _smallest_neighbours(edges), ["node"], ["root"])
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, ["root"], ["node"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    node_stats = endpoints.groupBy("end").agg(
        count_if(col("side") == 0).alias("as_node"), F.max("side").alias("as_root")
    )
    return node_stats.filter(col("as_node") + col("as_root") > 1).count() == 0
