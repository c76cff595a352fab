"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source with a sampling rate of 2.3 contributes two guaranteed copies of every document, plus a sample for the
remaining 0.3. For that sample, each document gets an inclusion probability and a rank: its random odds divided by its
inclusion odds. The lowest ranks are selected. Sampling is stratified by narrow bands of document length with
precomputed sample sizes, which controls both the word count and the document count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nanvl,
    rint,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    select_representatives,
)
from morrowatt.llm.scale import salted_join, reliable_checkpoint

BANDS_PER_DOUBLING = 4
# Word count at which a document's default preference is half that of a very long document.
FRAGMENT_WORDS = 100
STRATUM_KEY = ["source_key", "band"]
CELL_KEY = [*STRATUM_KEY, "cell"]


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` rows by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(col("source").asc_nulls_last())
    indexed_sources = reliable_checkpoint(
        sources.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_sources.groupBy("part").agg(
        count("*").alias("sources"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("sources").over(Window.orderBy("part")) - col("sources")
    offsets = partition_stats.select(
        "part", (preceding_count - col("first")).alias("offset")
    )
    pattern_idx = ((col("serial") + col("offset")) % len(pattern)).cast("int")
    weight = array(*(lit(float(weight)) for weight in pattern))[pattern_idx]
    return indexed_sources.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A total of ``budget`` times the corpus word count is allocated according to ``weights``, a table of
    ``source, weight``. Each target is capped at ``max_copies`` times the source's word count, and the excess is
    redistributed. Documents with a higher ``preference`` (0 to 1) are more likely to be sampled; the default
    down-weights short documents. The result is deterministic for a given seed.

    Returns one row per input row: ``doc_id``, ``source``, the identity columns, ``size`` in words, ``source_size``,
    ``target``, ``inclusion`` (the probability of one copy beyond the guaranteed ones) and ``copies``. A null source is
    treated as its own source. Sources without a positive weight and texts without words get no copies. A null
    preference is treated as 0. Duplicate rows are counted and sampled individually, empty input produces an empty plan,
    and other columns are ignored.
    """
    words = array_remove(split(coalesce(col("text"), lit("")), r"\s"), "")
    custom_preference = (
        lit(None)
        if preference is None
        else zeroifnull(nanvl(preference.cast("double"), lit(0.0)))
    )
    metric_cols = F.size(words).cast("long").alias("size"), custom_preference.cast(
        "double"
    ).alias("liking")
    size = col("size")
    effective_preference = _clip(
        coalesce("liking", size / (size + FRAGMENT_WORDS)), 0.0, 1.0
    )
    doc_stats = reliable_checkpoint(
        docs.select("doc_id", "source", *identity_columns(), *metric_cols)
    )
    doc_stats = doc_stats.withColumns(
        {"source_key": _source_key(), "liking": effective_preference}
    )
    targets = _allocate_source_targets(doc_stats, weights, budget, max_copies)

    # Centring on the word-weighted mean keeps probabilities within [0, 1] and the expected word count on target.
    fractional_rate = col("rate") - floor("rate")
    inclusion_prob = fractional_rate + least(fractional_rate, 1 - fractional_rate) * (
        col("liking") - col("mean_liking")
    )
    candidates = salted_join(
        doc_stats, targets, ["source_key"], IDENTITY_COLUMNS
    ).withColumns(
        {
            "inclusion": when(size > 0, inclusion_prob).otherwise(0.0),
            "band": floor(BANDS_PER_DOUBLING * log2(size + 0.5)),
        }
    )
    copies = (
        when(size > 0, floor("rate") + col("drawn").cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return _draw_stratified_sample(
        reliable_checkpoint(candidates.drop("liking", "mean_liking", "weight")), seed
    ).select(
        "doc_id",
        "source",
        *IDENTITY_COLUMNS,
        "size",
        "source_size",
        "target",
        "inclusion",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as specified by ``plan``, numbering the copies from 1 in the ``copy`` column."""
    join_keys = {"source_key": _source_key()}
    copy_counts = (
        plan.withColumns(join_keys)
        .groupBy(*IDENTITY_COLUMNS, "source_key")
        .agg(F.sum("copies").alias("copies"))
    )
    copy_counts = reliable_checkpoint(copy_counts.filter("copies > 0"))
    selected_docs = select_representatives(
        docs, copy_counts, lambda match: {"copy": match["copies"]}, join_keys
    )
    return selected_docs.withColumn("copy", explode(sequence(lit(1), "copy")))


def _source_key() -> Column:
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _clip(value: Column, low: Column | float, high: Column | float) -> Column:
    return greatest(lit(low), least(lit(high), value))


def _deterministic_sum(fraction_col: str, amount: Column) -> Column:
    """Sum in decimal so that the result, and any quota rounded from it, does not depend on row order."""
    return F.sum(col(fraction_col).cast("decimal(13,12)") * amount.cast("int")).cast(
        "double"
    )


def _allocate_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing the excess from capped sources to the others."""
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_stats = doc_stats.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        try_divide(_deterministic_sum("liking", col("size")), F.sum("size")).alias(
            "mean_liking"
        ),
    )
    sources = reliable_checkpoint(
        source_stats.join(source_weights, "source_key", "left").fillna(0.0, ["weight"])
    )
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight >= max_copies * size
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, max_copies * size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (
            budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped
    target = least(words_per_weight * weight, (max_copies * size).cast("double"))
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    )


def _sample_sizes(candidates: DataFrame) -> DataFrame:
    """Compute each length band's document ``quota``, carrying the rounding error in words over to shorter bands."""
    band_stats = candidates.groupBy(STRATUM_KEY).agg(
        count("*").alias("docs"),
        _deterministic_sum("inclusion", lit(1)).alias("expected"),
        _deterministic_sum("inclusion", col("size")).alias("words"),
    )

    def allocate_quota(acc: Column, band: Column) -> Column:
        target_words = acc["owed"] + band["words"]
        mean_size = zeroifnull(try_divide(band["words"], band["expected"]))
        quota = _clip(
            zeroifnull(rint(try_divide(target_words, mean_size))), 0.0, band["docs"]
        )
        return struct(
            (target_words - quota * mean_size).alias("owed"),
            array_append(acc["quotas"], quota).alias("quotas"),
        )

    longest_first = sort_array(
        collect_list(struct("band", "docs", "expected", "words")), asc=False
    )
    initial_acc = struct(
        lit(0.0).alias("owed"), array().cast("array<double>").alias("quotas")
    )
    quotas = aggregate("bands", initial_acc, allocate_quota)["quotas"]
    bands_with_quotas = zip_with(
        "bands", quotas, lambda band, quota: band.withField("quota", quota)
    )
    return (
        band_stats.groupBy("source_key")
        .agg(longest_first.alias("bands"))
        .select("source_key", inline(bands_with_quotas))
    )


def _draw_stratified_sample(candidates: DataFrame, seed: int) -> DataFrame:
    """Flag the ``quota`` documents with the lowest ranks in each band as ``drawn``.

    To avoid sorting a whole band, its ranks are range-partitioned into about ``sqrt(docs)`` buckets (``cell``). A
    document's position is the row count of the preceding buckets plus its row number within its own bucket.
    """

    def odds(probability: Column) -> Column:
        probability = _clip(probability, 1e-15, 1 - 1e-15)
        return probability / (1 - probability)

    uniform = shiftrightunsigned(xxhash64(lit(seed), *IDENTITY_COLUMNS), 11) / float(
        2**53
    )
    scaled_rank = col("rank") * odds(col("expected") / col("docs"))
    ranked = reliable_checkpoint(
        salted_join(
            candidates, _sample_sizes(candidates), STRATUM_KEY, IDENTITY_COLUMNS
        )
        .withColumn("rank", odds(uniform) / odds(col("inclusion")))
        .withColumn("cell", floor(sqrt("docs") * (1 - 1 / (1 + scaled_rank))))
        .drop("docs", "expected", "words")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(STRATUM_KEY).orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        ranked.groupBy(CELL_KEY)
        .count()
        .select(*CELL_KEY, preceding_count.alias("earlier"))
    )
    position = col("earlier") + row_number().over(
        Window.partitionBy(CELL_KEY).orderBy("rank", *IDENTITY_COLUMNS)
    )
    return ranked.join(bucket_offsets, CELL_KEY).withColumn(
        "drawn", position <= col("quota")
    )
