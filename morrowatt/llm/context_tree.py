"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

A byte is encoded as eight binary decisions. Each decision, identified by the byte's preceding bits, has its own tree,
whose node at depth ``d`` counts the zeros and ones seen after one context of ``d`` bytes. A node's weighted probability
is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities.

An n-gram is packed into a long: the context, oldest byte first, followed by the target byte. A node id is an n-gram
whose last byte is replaced by a 1 followed by the bits already encoded. Dropping the oldest byte gives the parent id,
so each level of all trees is one aggregation of the level below, and no group or join key has more than 256 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    log,
    log10,
    log1p,
    sequence,
    when,
)

from morrowatt.llm.scale import ScratchSpace

MAX_DEPTH = 6


def gram_log_probabilities(
    gram_counts: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``gram`` with the log10 probability of its last byte given its context as ``value``.

    ``gram_counts`` has one row per ``gram`` with its training count ``n``, which is zero for scoring-only n-grams.
    """
    decisions = gram_counts.select(
        "gram", "n", explode(sequence(lit(0), lit(7))).alias("step")
    ).select(
        "gram",
        "n",
        expr("(gram & -256) | shiftright(256 | (gram & 255), 8 - step)").alias("node"),
        (getbit("gram", 7 - col("step")) == 1).alias("is_one"),
    )
    predictions = _predict_leaf_probabilities(_build_levels(decisions, depth, scratch))
    probability = when(col("is_one"), col("one")).otherwise(col("zero"))
    return (
        decisions.join(predictions, "node")
        .groupBy("gram")
        .agg(F.sum(log10(probability)).alias("value"))
    )


def _build_levels(
    decisions: DataFrame, depth: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Return the levels, roots first, with each node's counts and the posterior weight ``own`` of its KT estimate."""
    leaves = decisions.groupBy("node").agg(
        F.sum(when(col("is_one"), 0).otherwise(col("n"))).alias("zeros"),
        F.sum(when(col("is_one"), col("n")).otherwise(0)).alias("ones"),
    )
    levels = [
        scratch.table(
            leaves.withColumns({"log_weighted": _log_kt_estimate(), "own": lit(1.0)})
        )
    ]
    log_kt = col("alone")
    log_children = col("split")
    log_sum = greatest(log_kt, log_children) + log1p(exp(-F.abs(log_kt - log_children)))
    agg_exprs = [
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    ]
    for level in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_ancestor(level).alias("node"))
            .agg(*agg_exprs)
            .withColumn("alone", _log_kt_estimate())
        )
        weighted = parents.withColumns(
            {"log_weighted": log_sum - math.log(2), "own": exp(log_kt - log_sum)}
        )
        levels.insert(0, scratch.table(weighted.drop("alone", "split")))
    return levels


def _predict_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's ``zero`` and ``one`` probabilities as a weighted mixture of the KT estimates on its path."""
    count_weight = col("remaining") * col("own") / (col("zeros") + col("ones") + 1)
    mixture_cols = [
        "node",
        (col("zero") + count_weight * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + count_weight * (col("ones") + 0.5)).alias("one"),
        (col("remaining") * (1 - col("own"))).alias("remaining"),
    ]
    mixture = (
        levels[0]
        .withColumns({"zero": lit(0.0), "one": lit(0.0), "remaining": lit(1.0)})
        .select(mixture_cols)
    )
    for parent_level, nodes in enumerate(levels[1:]):
        children = nodes.withColumn("parent", _ancestor(parent_level))
        mixture = children.join(
            mixture.withColumnRenamed("node", "parent"), "parent"
        ).select(mixture_cols)
    return mixture


def _ancestor(level: int) -> Column:
    return col("node").bitwiseAND(lit(256 ** (level + 1) - 1).cast("long"))


def _log_kt_estimate() -> Column:
    """Return the natural log of the KT probability of a sequence with the row's ``zeros`` and ``ones`` counts."""
    zeros, ones = col("zeros"), col("ones")
    estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return when(zeros + ones > 0, estimate).otherwise(0.0)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` where it is accurate to ten digits."""
    z = x + 8
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = math.prod((x + step for step in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
