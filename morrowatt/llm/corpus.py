"""Shared conventions and helpers for operators on document tables.

A document is a row with ``doc_id`` and ``text``. Unless an operator documents otherwise:

* each input row produces one output row, so duplicate rows get the same result and empty input gives empty output;
* null text is treated as an empty string, and long text is never truncated;
* a null id is treated as the maximum long value, but stays null in the output;
* extra columns pass through, except that a result column overwrites an input column of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from morrowatt.session import apply_runtime_settings

MAX_DOC_ID = 2**63 - 1
# Composite key that identifies a document without its full text, even when ids are null or duplicated.
IDENTITY_COLUMNS = ["doc_key", "text_key"]
SPANS_TYPE = "array<struct<start:int,stop:int>>"

JoinKeys = dict[str, Column]
ResultBuilder = Callable[[Column], dict[str, Column]]


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return apply_runtime_settings(spark).read.parquet(
        f"{base_path.rstrip('/')}/{name}.parquet"
    )


def doc_key(id_column: str = "doc_id") -> Column:
    return coalesce(col(id_column).cast("long"), lit(MAX_DOC_ID))


def text_bytes(text_column: str = "text") -> Column:
    """Encode the text as UTF-8. Malformed bytes are replaced with U+FFFD, so 0xFF never occurs."""
    return make_valid_utf8(coalesce(col(text_column), lit(""))).cast("binary")


def identity_columns() -> list[Column]:
    return [
        doc_key().alias("doc_key"),
        xxhash64(coalesce(col("text"), lit(""))).alias("text_key"),
    ]


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def labelled_sample(labels: DataFrame, label_column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled ids by hash and return ``doc_id, label``. Conflicting labels resolve to 1."""
    binary_labels = labels.select(
        col("doc_id").cast("long"),
        (col(label_column).cast("int") > 0).cast("int").alias("label"),
    )
    labels_per_id = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return labels_per_id.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_results: ResultBuilder,
    extra_keys: JoinKeys | None = None,
) -> DataFrame:
    """Left-join annotations to the documents and add result columns.

    ``annotations_df`` must be unique on the identity columns plus ``extra_keys``, which must be non-null.
    ``build_results`` receives the matching row as a struct, or null if there is no match.
    """
    joined, join_keys, annotation_column = _join_annotations(
        docs, annotations_df, extra_keys or {}, "left"
    )
    return joined.withColumns(build_results(col(annotation_column))).drop(
        annotation_column, *join_keys
    )


def select_representatives(
    docs: DataFrame,
    representatives: DataFrame,
    build_results: ResultBuilder = lambda annotation: {},
    extra_keys: JoinKeys | None = None,
) -> DataFrame:
    """Like ``annotate``, but return exactly one document per row of ``representatives``."""
    joined, join_keys, annotation_column = _join_annotations(
        docs, representatives, extra_keys or {}, "inner"
    )
    return (
        joined.withColumns(build_results(col(annotation_column)))
        .drop(annotation_column)
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, extra_keys: JoinKeys | None = None
) -> DataFrame:
    """Anti-join the documents against ``exclusions``, leaving their columns unchanged."""
    joined, join_keys, _ = _join_annotations(
        docs, exclusions, extra_keys or {}, "left_anti"
    )
    return joined.drop(*join_keys)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``[start, stop)`` intervals into a sorted ``spans`` array per document."""
    span_window = Window.partitionBy(IDENTITY_COLUMNS).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", coalesce(col("start") > previous_max_stop, lit(True)).cast("int")
        )
        .withColumn("run", F.sum("opens").over(span_window))
        .groupBy(*IDENTITY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(IDENTITY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("start", "stop")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def covered_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in an array lambda."""
    return transform(array(value), func)[0]


def unique_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"


def _join_annotations(
    docs: DataFrame, annotations_df: DataFrame, extra_keys: JoinKeys, how: str
) -> tuple[DataFrame, list[str], str]:
    """Return the joined DataFrame and the collision-free column names of its join keys and annotation struct."""
    join_keys = [unique_column_name() for _ in (*IDENTITY_COLUMNS, *extra_keys)]
    annotation_column = unique_column_name()
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, (*identity_columns(), *extra_keys.values())))
    )
    return (
        keyed_docs.join(
            annotations_df.select(*IDENTITY_COLUMNS, *extra_keys, struct("*")).toDF(
                *join_keys, annotation_column
            ),
            join_keys,
            how,
        ),
        join_keys,
        annotation_column,
    )
