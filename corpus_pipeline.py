"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
Extra columns pass through unchanged, and empty input yields empty output. The first stage drops texts without words
and the third drops duplicate rows. Null ids, sources and languages are treated as ordinary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from morrowatt.llm.corpus import read_table
from morrowatt.llm.decontamination import drop_contaminated
from morrowatt.llm.line_dedup import LineIndex
from morrowatt.llm.mixing import apply_mix, cyclic_weights, plan_mix
from morrowatt.llm.quality import drop_low_quality
from morrowatt.llm.queries import SOURCE_WEIGHTS
from morrowatt.llm.scale import stored
from morrowatt.llm.simhash import drop_near_duplicates
from morrowatt.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using ``source`` as the host and ``lang`` as the path."""
    return drop_low_quality(
        docs, read_table(spark, data_dir, "labels"), col("source"), col("lang")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    return (
        LineIndex.empty(spark)
        .insert(docs)
        .rewrite(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, returning one row per copy, numbered in ``copy`` (overwritten if it exists)."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{scratch_dir}/{name}")
    return docs
