"""Intermediate tables that tolerate executor loss, and joins that handle key skew."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    to_json,
    xxhash64,
)

from morrowatt.session import materialize, new_scratch_path
from morrowatt.sources.files import FilePath

MAX_BROADCAST_BYTES = 16 << 20
KEY_SLOTS = 8192
MIN_ROWS_PER_SALT = 256
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Temporary Parquet tables in a new subfolder of shared storage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        FilePath(self._spark, self._folder).remove_folder()

    def path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame, codec: str | None = None) -> DataFrame:
        return stored(df, self.path(), codec)


def stored(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to reliable storage. Use for narrow results and those that must outlive a ``ScratchSpace``."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, total_size: int, target_size: int) -> int:
    """Return the number of groups of about ``target_size``, but at least the default parallelism to use every core."""
    return max(
        math.ceil(total_size / target_size), spark.sparkContext.defaultParallelism
    )


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), num_buckets).cast("int")


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs, sending all values to the JVM in a single call."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the keys that are skewed in ``df``.

    A first pass counts the rows of ``df`` in a fixed number of key hash slots. Each oversized slot gets as many salts
    as it needs, assigned by hashing ``spread_by``. Only the lookup rows in those slots are replicated.
    """
    slot = hash_bucket(KEY_SLOTS, *keys)
    counts = dict(df.groupBy(slot).count().collect())
    target_splits = min(2 * shuffle_partitions(df.sparkSession), KEY_SLOTS // 2)
    rows_per_salt = max(sum(counts.values()) / target_splits, MIN_ROWS_PER_SALT)
    if max(counts.values(), default=0) <= rows_per_salt:
        return df.join(lookup, list(keys), how)
    num_salts = long_array(
        math.ceil(counts.get(i, 1) / rows_per_salt) for i in range(KEY_SLOTS)
    )[slot].cast("int")
    salted = df.withColumn("join_lane", hash_bucket(num_salts, *spread_by))
    replicated_lookup = lookup.withColumn(
        "join_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "join_lane"], how).drop("join_lane")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialised lookup table, broadcasting it if small enough and falling back to a salted join."""
    if total(lookup, octet_length(to_json(struct("*")))) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are not needed once a result is in shared storage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
