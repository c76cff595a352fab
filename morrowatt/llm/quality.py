"""Quality classification by hierarchical empirical Bayes.

A classifier scores each text independently. The scores are summed per host and per path within a host to give
Beta-binomial posteriors for the proportion of good documents. Host estimates shrink toward the corpus mean and path
estimates toward their host, with more shrinkage for smaller groups. The prior strength is estimated from the variance
between hosts and between paths. A document's final odds are its own evidence times the leave-one-out odds of its path.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
)

from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    JoinKeys,
    annotate,
    identity_columns,
    labelled_sample,
    text_bytes,
    exclude_documents,
)
from morrowatt.llm.logistic import fit_logistic, logit, sigmoid
from morrowatt.llm.scale import ScratchSpace, salted_join, reliable_checkpoint

FEATURES = [
    "shortness",
    "word_length",
    "short_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
    "capitals",
    "digits",
    "stops",
    "symbols",
]
PUNCTUATION = ".,;:?'\"-()"
SYMBOLS = "".join(sorted(set(string.punctuation) - set(PUNCTUATION)))
CHARACTER_CLASSES = [
    list(chars.encode())
    for chars in (string.ascii_uppercase, string.digits, PUNCTUATION, SYMBOLS)
]
# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
SITE_KEY = ["host", "path"]


def url_host(url: Column) -> Column:
    """Return the lowercased host without ``www.``, or null for a malformed URL."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = 100_000,
) -> DataFrame:
    """Score every document with a classifier trained on at most ``max_labelled`` rows of ``doc_id, quality``.

    Adds the classifier's ``text_score``, the leave-one-out posterior means ``host_score`` and ``path_score``, the
    combined ``score``, and ``keep`` (``score >= threshold``). Site statistics cover all documents. A null host or path
    forms its own group. A text without words scores 0. Null labels are ignored; if there are no labels, all texts with
    words score 0.5. See ``corpus`` for how other edge cases are handled.
    """
    site_keys = _site_keys(host, path)

    def build_output_columns(match: Column) -> dict[str, Column]:
        scores = {
            name: match[name]
            for name in ("text_score", "host_score", "path_score", "score")
        }
        return scores | {"keep": match["score"] >= threshold}

    return annotate(
        docs,
        _score_documents(docs, labels, site_keys, max_labelled),
        build_output_columns,
        site_keys,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = 100_000,
) -> DataFrame:
    """Return the documents that ``classify_quality`` flags as ``keep``, with their columns unchanged."""
    site_keys = _site_keys(host, path)
    return exclude_documents(
        docs,
        _score_documents(docs, labels, site_keys, max_labelled).filter(
            col("score") < threshold
        ),
        site_keys,
    )


def shrink_by_site(predictions: DataFrame) -> DataFrame:
    """Combine any classifier's log odds (``evidence``) with the host and path posteriors.

    ``host`` and ``path`` must be non-null. Rows with null evidence do not affect site statistics and get a null score.
    """
    text_score = col("text_score")
    predictions = predictions.withColumn("text_score", sigmoid(col("evidence")))
    path_stats = predictions.groupBy(SITE_KEY).agg(
        F.count(text_score).alias("path_docs"), F.sum(text_score).alias("path_good")
    )
    path_stats = reliable_checkpoint(path_stats.fillna(0.0, ["path_good"]))
    host_stats = reliable_checkpoint(
        path_stats.groupBy("host").agg(
            *(F.sum(f"path_{stat}").alias(f"host_{stat}") for stat in ("docs", "good"))
        )
    )
    total_docs, total_good = host_stats.agg(
        F.sum("host_docs"), F.sum("host_good")
    ).first()
    global_prior = lit(((total_good or 0) + 0.5) / ((total_docs or 0) + 1))

    host_strength = _prior_strength(host_stats, "host", global_prior)
    site_stats = reliable_checkpoint(
        salted_join(path_stats, host_stats, ["host"], ["path"])
    )
    path_strength = _prior_strength(
        site_stats, "path", _posterior("host", global_prior, host_strength)
    )
    return (
        salted_join(predictions, site_stats, SITE_KEY, predictions.columns)
        .withColumn(
            "host_score",
            _posterior("host", global_prior, host_strength, leaving_out=text_score),
        )
        .withColumn(
            "path_score",
            _posterior(
                "path", col("host_score"), path_strength, leaving_out=text_score
            ),
        )
        .withColumn(
            "score",
            sigmoid(col("evidence") + logit(col("path_score")) - logit(global_prior)),
        )
        .drop("host_docs", "host_good", "path_docs", "path_good")
    )


def text_features(text: bytes) -> list[float] | None:
    """Compute ``FEATURES`` over the full text. They are structural and apply to any whitespace-delimited language."""
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    num_trigrams = max(len(words) - 2, 0)
    return [
        len(words) ** -0.5,
        math.log(len(text) / len(words)),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= 3 and word.isalpha()
        )
        / len(words),
        max(word_counts.values()) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / max(num_trigrams, 1),
        1 - len(set(lines)) / len(lines),
        sum(not line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        *(histogram[char_class].sum() / len(text) for char_class in CHARACTER_CLASSES),
    ]


def _site_keys(host: Column, path: Column) -> JoinKeys:
    return {
        name: xxhash64(value.cast("string"), value.isNull())
        for name, value in zip(SITE_KEY, (host, path))
    }


def _score_documents(
    docs: DataFrame, labels: DataFrame, site_keys: JoinKeys, max_labelled: int
) -> DataFrame:
    texts = docs.select(*identity_columns(), *site_keys.values(), text_bytes()).toDF(
        *IDENTITY_COLUMNS, *SITE_KEY, "data"
    )
    features_df = texts.mapInArrow(
        _extract_features,
        "doc_key long, text_key long, host long, path long, features array<double>",
    )
    feature_cols = {name: get("features", idx) for idx, name in enumerate(FEATURES)}
    has_words = col("features").isNotNull()
    sampled_labels = labelled_sample(labels, "quality", max_labelled).withColumnRenamed(
        "doc_id", "doc_key"
    )
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        feature_table = scratch.table(features_df)
        training_groups = (
            feature_table.filter(has_words)
            .join(broadcast(sampled_labels), "doc_key")
            .groupBy("doc_key", "label")
        )
        classifier = fit_logistic(
            training_groups.agg(F.min("features").alias("features")).withColumns(
                feature_cols
            ),
            FEATURES,
        )
        log_odds = when(has_words, classifier.log_odds(feature_cols))
        scores = shrink_by_site(
            feature_table.select(
                *IDENTITY_COLUMNS, *SITE_KEY, log_odds.alias("evidence")
            )
        )
        return reliable_checkpoint(
            scores.fillna(0.0, ["text_score", "score"]).dropDuplicates(
                [*IDENTITY_COLUMNS, *SITE_KEY]
            )
        )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array(
            [text_features(text.as_py()) for text in batch["data"]],
            pa.list_(pa.float64()),
        )
        yield batch.drop_columns("data").append_column("features", features)


def _posterior(
    level: str, prior: Column, strength: float, leaving_out: Column | None = None
) -> Column:
    num_good = col(f"{level}_good")
    num_docs = col(f"{level}_docs")
    if leaving_out is not None:
        num_good = num_good - coalesce(leaving_out, lit(0.0))
        num_docs = num_docs - leaving_out.isNotNull().cast("int")
    return greatest(
        lit(1e-9),
        least(lit(1 - 1e-9), (num_good + strength * prior) / (num_docs + strength)),
    )


def _prior_strength(group_stats: DataFrame, level: str, prior: Column) -> float:
    """Estimate the Beta prior's pseudo-count from the overdispersion between groups, using the method of moments."""
    num_docs = col(f"{level}_docs")
    variance = prior * (1 - prior)
    excess_variance = (
        num_docs * (col(f"{level}_good") / num_docs - prior) ** 2 - variance
    )
    observed_excess, max_excess = (
        group_stats.filter(num_docs > 1)
        .agg(F.sum(excess_variance), F.sum((num_docs - 1) * variance))
        .first()
    )
    if not max_excess or observed_excess <= 0:
        return MAX_STRENGTH
    return min(max(max_excess / observed_excess - 1, MIN_STRENGTH), MAX_STRENGTH)
