"""Reports that run each operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    substring_index,
    when,
)

from morrowatt.llm import warc
from morrowatt.llm.corpus import covered_length, in_fold, read_table, text_bytes
from morrowatt.llm.decontamination import find_contamination
from morrowatt.llm.hamming_search import find_nearest_codes, sign_code
from morrowatt.llm.line_dedup import drop_repeated_lines
from morrowatt.llm.lm_scoring import score_documents
from morrowatt.llm.mixing import cyclic_weights, plan_mix
from morrowatt.llm.quality import classify_quality
from morrowatt.llm.simhash import find_near_duplicates
from morrowatt.llm.substring_dedup import remove_repeats
from morrowatt.llm.toxicity import fit_toxicity, score_toxicity
from morrowatt.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 20


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by sign-bit Hamming distance, including self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter(col("id") % QUERY_STRIDE == 0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_bytes(), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, make them seekable, and report each record as read by offset."""
    archive_dir = new_scratch_path(spark, "archives")
    streams_dir = f"{archive_dir}/streams"
    seekable_dir = f"{archive_dir}/seekable"
    warc.normalize_archives(
        warc.write_archives(read_table(spark, data_dir, "pages"), streams_dir),
        seekable_dir,
    )
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("declared_bytes")).otherwise(octet_length("payload"))
    digest = when(is_revisit, substring_index("declared_digest", ":", -1)).otherwise(
        sha2("payload", 256)
    )
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes removed as duplicates of earlier documents, and a digest of the rest."""
    removed_bytes = covered_length(col("removed"))
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the documents."""
    held_out = in_fold(1)
    scored = score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out
    )
    return scored.withColumn("held_out", held_out).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on 80% of the labels with ``source`` as the host and ``lang`` as the path."""
    held_out = in_fold(0)
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return classify_quality(
        docs, labels.filter(~held_out), col("source"), col("lang")
    ).select(
        "doc_id",
        "keep",
        "score",
        "text_score",
        "host_score",
        "path_score",
        held_out.alias("held_out"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity using a lexicon trained on 80% of the labels."""
    held_out = in_fold(0)
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
