"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    annotate,
    covered_length,
    merge_spans,
    spans_or_empty,
    bind_once,
    exclude_documents,
)
from morrowatt.llm.positional_index import PositionalIndex, tokenize
from morrowatt.llm.scale import ScratchSpace, lookup_join, reliable_checkpoint


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Annotate each document with the spans that match ``ngram_size`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Shorter items are matched as one phrase, and items with no words never
    match. ``slop`` is the number of extra words allowed within a match. Pass a prebuilt ``index`` of ``docs`` to reuse
    it across benchmarks. Adds ``n_words``, ``hit_spans`` (word ranges), ``n_hit``, ``item_ids`` (sorted and distinct)
    and ``contaminated``. Items with a null id still match but are omitted from ``item_ids``. Null or empty text is
    never contaminated; see ``corpus`` for other edge cases.
    """
    item_ngrams, phrases = _build_benchmark_phrases(benchmark, ngram_size)
    phrase_items = lookup_join(item_ngrams, phrases, ["terms"], ["item_id"]).select(
        "phrase_id", "item_id"
    )
    with ScratchSpace(docs.sparkSession, "postings") as scratch:
        index = index or PositionalIndex.build(docs, scratch.path())
        matches = scratch.table(index.matches(phrases, slop))
        matched_items = lookup_join(
            matches.select(*IDENTITY_COLUMNS, "phrase_id").distinct(),
            phrase_items,
            ["phrase_id"],
            IDENTITY_COLUMNS,
        )
        item_ids = matched_items.groupBy(IDENTITY_COLUMNS).agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        annotations_df = reliable_checkpoint(
            index.word_counts().join(
                merge_spans(matches).join(item_ids, IDENTITY_COLUMNS),
                IDENTITY_COLUMNS,
                "left",
            )
        )

    def build_results(annotation: Column) -> dict[str, Column]:
        spans = spans_or_empty(annotation["spans"])
        return {
            "n_words": coalesce(annotation["n_words"], lit(0)),
            "hit_spans": spans,
            "n_hit": covered_length(spans),
            "item_ids": coalesce(annotation["item_ids"], array()),
            "contaminated": size(spans) > 0,
        }

    return annotate(docs, annotations_df, build_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag and return the rest unchanged."""
    _, phrases = _build_benchmark_phrases(benchmark, ngram_size)
    with ScratchSpace(docs.sparkSession, "postings") as scratch:
        matches = PositionalIndex.build(docs, scratch.path()).matches(phrases, slop)
        return exclude_documents(
            docs, reliable_checkpoint(matches.select(IDENTITY_COLUMNS).distinct())
        )


def _build_benchmark_phrases(
    benchmark: DataFrame, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the n-grams (``terms``) per ``item_id``, and the distinct n-grams with a generated ``phrase_id``."""
    if ngram_size < 1:
        raise ValueError("window must be at least 1")
    item_ngrams = reliable_checkpoint(
        benchmark.select(
            "item_id", explode(_word_ngrams(ngram_size)).alias("terms")
        ).distinct()
    )
    return item_ngrams, reliable_checkpoint(
        item_ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )


def _word_ngrams(ngram_size: int) -> Column:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, ngram_size)),
        )

    return bind_once(tokenize(col("text")), build_ngrams)
