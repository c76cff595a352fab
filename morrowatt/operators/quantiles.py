"""Exact quantiles per location, without collecting a location's values in one task as ``percentile`` does."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, log1p, rint, signum, when

# Log-scale buckets have a relative width of about 1/64, which bounds the bucket count over all doubles.
_BUCKETS_PER_E_FOLD = 64


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles: one row per location with non-null values, one column per probability.

    A histogram identifies the buckets containing the target ranks. Only their distinct values are sorted, separately
    for each bucket.
    """
    bucket_key = ["location_id", "bucket"]
    values = df.filter(col(column).isNotNull()).select(
        "location_id", col(column).alias("value"), _bucket(col(column)).alias("bucket")
    )
    positions = {
        name: (col("total") - 1) * probability
        for name, probability in probabilities.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("first_rank") <= rank) & (rank < col("first_rank") + col("count"))

    location_window = Window.partitionBy("location_id")
    rank_conditions = [
        contains_rank(round_fn(position))
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    buckets = (
        values.groupBy(bucket_key)
        .count()
        .withColumn(
            "first_rank",
            F.sum("count").over(location_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("total", F.sum("count").over(location_window))
        .filter(greatest(*rank_conditions))
        .drop("count")
    )
    bucket_window = Window.partitionBy(bucket_key).orderBy("value")
    ranked = (
        values.join(buckets, bucket_key)
        .groupBy(*bucket_key, "first_rank", "total", "value")
        .count()
        .withColumn(
            "first_rank",
            col("first_rank") + F.sum("count").over(bucket_window) - col("count"),
        )
    )

    def interpolate_quantile(position: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(round_fn(position)), col("value")))
            for round_fn in (floor, ceil)
        )
        return when(low == high, low).otherwise(
            low + (high - low) * (position - floor(position))
        )

    return (
        ranked.groupBy("location_id", "total")
        .agg(
            *(
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
        .drop("total")
    )


def _bucket(value: Column) -> Column:
    return rint(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_E_FOLD)
