"""Skew-resistant joins for data where one location holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from morrowatt.functions.times import hour_number, utc_date

NUM_SALT_BUCKETS = 8
BLOOM_FILTER_WORDS = 1 << 20


def salted_join(
    df: DataFrame, lookup_df: DataFrame, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per location, using a salted join key.

    Adaptive execution cannot split a skewed join against an aggregate that is already partitioned by the join key.
    Salting on ``salt_by`` distributes a hot key up front and reshuffles both sides, so any partition that is still
    too large can be split further at runtime.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, ["location_id", "salt"], how).drop("salt")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data, so small compressed files never cause a broadcast."""
    return df.hint("merge")


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter on the columns of ``keys``. False positives are possible, so follow with an exact join.

    The key hashes are broadcast as a bitmap of bounded size, dropping most unmatched rows before any shuffle. More
    keys only raise the false positive rate. Returns ``df`` unchanged if the session has broadcast joins disabled.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("screen_word")).agg(
        bit_or(bit_mask).alias("screen_bits")
    )
    is_set = (word_index == col("screen_word")) & (
        bit_mask.bitwiseAND(col("screen_bits")) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_semi")


def prefilter_by_day(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``bloom_prefilter`` on ``location_id`` and the UTC date of ``ts``."""
    day_keys = keys.select("location_id", utc_date("ts").alias("screen_day"))
    return bloom_prefilter(df.withColumn("screen_day", utc_date("ts")), day_keys).drop(
        "screen_day"
    )


def prefilter_by_hour(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``bloom_prefilter`` on ``location_id`` and ``ts``.

    Rows are prefiltered by day first, which stays selective even when the hourly keys saturate their bitmap.
    """
    return bloom_prefilter(prefilter_by_day(df, keys), keys)


def filter_locations(df: DataFrame, locations: DataFrame | None) -> DataFrame:
    """Filter ``df`` to the given locations, or return it unchanged if ``locations`` is ``None``."""
    return (
        df
        if locations is None
        else df.join(locations.select("location_id"), "location_id", "left_semi")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    time_col: str,
    event_time_col: str,
    value_cols: Sequence[str],
    rank_by: str | None = None,
) -> DataFrame:
    """Add ``value_cols`` from the location's latest event (or highest ``rank_by``) at or before each row's time.

    To avoid a pairwise range join, the distinct lookup times are sorted together with the events of the same
    location and hour. The top-ranked event of all earlier hours is carried forward from an hourly aggregate.
    """
    event = struct(col(rank_by or event_time_col).alias("rank"), *value_cols)
    event_rows = events.select(
        "location_id", col(event_time_col).alias(time_col), event.alias("event")
    )
    lookup_rows = df.select("location_id", time_col, lit(True).alias("asked"))
    timeline = (
        event_rows.unionByName(lookup_rows, allowMissingColumns=True)
        .dropna(subset=["location_id", time_col])
        .groupBy("location_id", time_col)
        .agg(F.max("event").alias("event"), bool_or("asked").alias("asked"))
        .withColumn("hour", hour_number(col(time_col)))
    )
    preceding_window = (
        Window.partitionBy("location_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = timeline.groupBy("location_id", "hour").agg(
        F.max(F.max("event")).over(preceding_window).alias("event")
    )
    hour_window = Window.partitionBy("location_id", "hour").orderBy(
        col(time_col).asc_nulls_first()
    )
    matches = (
        timeline.unionByName(prior_events, allowMissingColumns=True)
        .withColumn("event", F.max("event").over(hour_window))
        .filter("asked")
        .select("location_id", time_col, *(f"event.{name}" for name in value_cols))
    )
    return df.join(matches, ["location_id", time_col], "left")
