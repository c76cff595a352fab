"""Toxicity scoring with a weighted lexicon that is learnt from labels and can be extended manually.

The lexicon contains words and stems that occur mostly in toxic documents. Logistic regression converts a text's
length-normalised match weight into a probability. The regression is fitted on out-of-fold matches to avoid target
leakage, since a lexicon overfits the documents it was trained on.
"""

from __future__ import annotations

import math
import typing
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from morrowatt.llm.arrays import rebatch_by_size
from morrowatt.llm.corpus import labelled_sample, text_bytes, unique_column_name
from morrowatt.llm.lexicon import STEM_WILDCARD, LexiconMatcher, normalize_words
from morrowatt.llm.logistic import LogisticModel, fit_logistic, sigmoid
from morrowatt.llm.scale import ScratchSpace, hash_bucket, reliable_checkpoint

# Harmless English phrases that contain a common insult.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
FOLDS = 5
STEM_LENGTHS = range(3, 9)
# Term selection thresholds: toxic count, toxic fraction, and log-likelihood ratio against the base rate.
MIN_TOXIC_USES = 3
MIN_PURITY = 0.7
MIN_SURPRISE = 10.0
# Pseudocount added to a term's clean count. Its weight is the square of the smoothed toxic fraction.
SMOOTHING_COUNT = 4
# Added to every word count so that a single match does not dominate the score of a very short text.
LENGTH_PRIOR_WORDS = 20
SLAB_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: LogisticModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_labelled: int = 30_000,
    max_terms: int = 10_000,
) -> ToxicityModel:
    """Fit a model with up to roughly ``max_terms`` terms on at most ``max_labelled`` rows of ``doc_id, toxic``.

    ``known_terms`` are added with their own weights, on a scale of 0 to 1. Duplicate texts count once. Null labels
    are ignored; with no labels, the model scores every text 0.5.
    """
    labelled = reliable_checkpoint(labelled_sample(labels, "toxic", max_labelled))
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data")).join(
        broadcast(labelled), "doc_id"
    )
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        distinct = texts.groupBy("data").agg(F.max("label").alias("label"))
        sample = scratch.table(distinct.withColumn("fold", hash_bucket(FOLDS, "data")))
        lexicons = [
            lexicon | dict(known_terms or {})
            for lexicon in _learn_lexicons(sample, max_terms)
        ]
        matched = sample.select(
            "label",
            _match_lexicons(lexicons, exceptions, col("data"), col("fold")).alias(
                "found"
            ),
        )
        features = _match_features(col("found"))
        classifier = fit_logistic(
            scratch.table(matched).withColumns(features).limit(max_labelled),
            list(features),
        )
    return ToxicityModel(lexicons[FOLDS], tuple(exceptions), classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_matches``, ``density`` (matched weight per hundred words) and ``score`` (0 to 1) without a shuffle.

    The score depends only on the text. Null and empty texts score the same as texts with no matches; see ``corpus``
    for other edge cases.
    """
    temp_column = unique_column_name()
    stats = col(temp_column)
    matched = docs.withColumn(
        temp_column,
        _match_lexicons([model.weights], model.exceptions, text_bytes(), lit(0)),
    )
    score = sigmoid(model.curve.log_odds(_match_features(stats)))
    return matched.withColumns(
        {"n_matches": stats["matches"], "density": _density(stats), "score": score}
    ).drop(temp_column)


def _density(stats: Column) -> Column:
    return 100 * stats["weight"] / (stats["words"] + LENGTH_PRIOR_WORDS)


def _match_features(stats: Column) -> dict[str, Column]:
    return {"root_density": sqrt(_density(stats)), "heaviest": stats["heaviest"]}


def _match_lexicons(
    lexicons: list[dict[str, float]],
    exceptions: Sequence[str],
    data: Column,
    lexicon_idx: Column,
) -> Column:
    """Return match statistics for each text against the lexicon at ``lexicon_idx``."""

    # Spark only recognises an iterator UDF if its type hints use the ``typing`` aliases.
    @arrow_udf("words long, matches long, weight double, heaviest double")
    def match(
        batches: typing.Iterator[typing.Tuple[pa.Array, pa.Array]],
    ) -> typing.Iterator[pa.Array]:
        matchers = [LexiconMatcher(weights, exceptions) for weights in lexicons]
        result_type = pa.struct(
            {
                "words": pa.int64(),
                "matches": pa.int64(),
                "weight": pa.float64(),
                "heaviest": pa.float64(),
            }
        )
        for texts, lexicon_indices in batches:
            rows = []
            for text, idx in zip(texts, lexicon_indices.to_pylist()):
                words = normalize_words(text.as_py().decode())
                weights = matchers[idx].weights(words)
                rows.append(
                    (
                        len(words),
                        len(weights),
                        math.fsum(weights),
                        max(weights, default=0.0),
                    )
                )
            yield pa.array(rows, result_type)

    return match(data, lexicon_idx)


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[dict[str, float]]:
    """Return one lexicon per held-out fold, followed by one trained on all folds."""
    num_docs, num_toxic_docs = sample.agg(count("*"), F.sum("label")).first()
    base_rate = ((num_toxic_docs or 0) + 0.5) / (num_docs + 1)

    def count_excluding_fold(fold: int) -> Column:
        counts = (
            F.sum(when(col("fold") != fold, col(name))).alias(name)
            for name in ("toxic", "clean")
        )
        return struct(lit(fold).alias("lexicon"), *counts)

    counts = sample.mapInArrow(
        _count_terms, "term string, fold int, toxic long, clean long"
    )
    term_counts = counts.groupBy("term").agg(
        array(*map(count_excluding_fold, range(FOLDS + 1))).alias("folds")
    )
    toxic, clean = col("toxic"), col("clean")
    purity = toxic / (toxic + clean)
    llr = toxic * log(purity / base_rate) + clean * log(
        greatest(1 - purity, lit(1e-9)) / (1 - base_rate)
    )
    selected_terms = (
        term_counts.filter(col("folds")[FOLDS]["toxic"] >= MIN_TOXIC_USES)
        .select("term", inline("folds"))
        .filter(
            (toxic >= MIN_TOXIC_USES)
            & (purity >= max(MIN_PURITY, base_rate))
            & (llr >= MIN_SURPRISE)
        )
        .orderBy(llr.desc(), "term", "lexicon")
        .limit((FOLDS + 1) * max_terms)
    )
    lexicons: list[dict[str, float]] = [{} for _ in range(FOLDS + 1)]
    for row in selected_terms.collect():
        lexicons[row.lexicon][row.term] = (
            row.toxic / (row.toxic + row.clean + SMOOTHING_COUNT)
        ) ** 2
    return lexicons


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count toxic and clean term occurrences per fold. Each distinct word in a document counts once, as do its stems."""
    for batch in rebatch_by_size(batches, "data", SLAB_BYTES):
        counters = defaultdict(Counter)
        for row in batch.to_pylist():
            words = set(normalize_words(row["data"].decode()))
            stems = [
                word[:length] + STEM_WILDCARD
                for length in STEM_LENGTHS
                for word in words
                if len(word) >= length
            ]
            counters[row["fold"], row["label"]].update([*words, *stems])
        for (fold, label), counter in counters.items():
            counts = pa.array(counter.values(), pa.int64())
            zeros = pa.repeat(0, len(counter))
            yield pa.record_batch(
                {
                    "term": pa.array(counter.keys(), pa.string()),
                    "fold": pa.repeat(pa.scalar(fold, pa.int32()), len(counter)),
                    "toxic": counts if label else zeros,
                    "clean": zeros if label else counts,
                }
            )
