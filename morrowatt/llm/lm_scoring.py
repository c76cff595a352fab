"""Score documents with a byte-level context-tree model and a word-level unigram baseline.

Both models grow with the corpus, so neither is broadcast. Documents are hash-partitioned into one bounded chunk per
task. Each chunk emits its distinct n-grams and words with their training counts, and receives only the model values
for those keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    lit,
    octet_length,
    sequence,
)

from morrowatt.llm.arrays import rebatch_by_size
from morrowatt.llm.context_tree import MAX_DEPTH, gram_log_probabilities
from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    annotate,
    identity_columns,
    text_bytes,
)
from morrowatt.llm.scale import (
    ScratchSpace,
    group_count,
    hash_bucket,
    reliable_checkpoint,
    total,
)

SLAB_BYTES = 1 << 20
# Bytes of text per batch when aggregating counts and looking up words.
BATCH_BYTES = 8 << 20
ROW_BYTES = 64
# Chunks requesting a key are tracked in groups (lanes) of this size, each stored as a 64-bit mask.
CHUNKS_PER_LANE = 64
# This byte never occurs in valid UTF-8, so it serves as both start padding and the end-of-text marker.
BOUNDARY = b"\xff"
COUNTS_SCHEMA = "chunk int, gram long, word string, n long"
SCORES_SCHEMA = "doc_key long, text_key long, n_bytes long, score double, n_tokens long, n_known long, log_counts double"


def score_documents(
    docs: DataFrame, training: Column, depth: int = 4, chunk_bytes: int = 24 << 20
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every document. A-Z are lowercased first.

    Adds ``score``, the log10 probability of the text and its end marker under context-tree weighting with up to
    ``depth`` bytes of context, and ``bits_per_byte``, the code length per byte, counting the end marker as one byte.
    The baseline splits on ASCII whitespace and appends an end token. It adds ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and ``base_score``, the log10 unigram probability with add-0.5 smoothing.

    Null or empty text is scored as just the end marker. With no training rows, every byte costs eight bits. Duplicate
    rows count once per occurrence; see ``corpus`` for other edge cases. ``chunk_bytes`` does not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    spark = docs.sparkSession
    num_chunks = group_count(
        spark,
        total(docs, coalesce(octet_length("text"), lit(0)) + ROW_BYTES),
        chunk_bytes,
    )
    texts = docs.select(
        *identity_columns(),
        coalesce(training, lit(False)).alias("learn"),
        text_bytes().alias("data"),
    )
    texts = texts.withColumn(
        "chunk", hash_bucket(num_chunks, *IDENTITY_COLUMNS)
    ).repartitionById(num_chunks, "chunk")

    def count_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _count_chunk(key[0], batches, depth)

    with ScratchSpace(spark, "language-model") as scratch:
        chunk_counts = scratch.table(
            texts.groupBy("chunk").applyInArrow(count_group, COUNTS_SCHEMA)
        )
        ngram_requests, word_requests = (
            scratch.table(_build_lookup_requests(chunk_counts, key))
            for key in ("gram", "word")
        )
        ngram_counts = ngram_requests.groupBy("gram").agg(F.sum("n").alias("n"))
        word_counts = scratch.table(
            word_requests.groupBy("word").agg(F.sum("n").alias("value"))
        )
        train_tokens, vocab_size = word_counts.agg(
            F.sum("value"), count_if(col("value") > 0)
        ).first()
        model_values = scratch.table(
            ngram_requests.join(
                gram_log_probabilities(ngram_counts, depth, scratch), "gram"
            )
            .unionByName(
                word_requests.join(word_counts, "word"), allowMissingColumns=True
            )
            .select("gram", "word", "value", "lane", "askers")
        )
        chunk_models = _fan_out_to_chunks(model_values).repartitionById(
            num_chunks, "chunk"
        )
        distinct_texts = texts.drop("learn").dropDuplicates(
            ["chunk", *IDENTITY_COLUMNS]
        )
        cogrouped = distinct_texts.groupBy("chunk").cogroup(
            chunk_models.groupBy("chunk")
        )
        scores = reliable_checkpoint(
            cogrouped.applyInArrow(
                lambda chunk, model: _score_chunk(chunk, model, depth), SCORES_SCHEMA
            )
        )

    log_total = math.log10((train_tokens or 0) + 0.5 * (vocab_size + 1))
    return annotate(
        docs,
        scores,
        lambda annotation: {
            "score": annotation["score"],
            "bits_per_byte": -annotation["score"]
            * math.log2(10)
            / (annotation["n_bytes"] + 1),
            "n_tokens": annotation["n_tokens"],
            "n_known": annotation["n_known"],
            "train_tokens": lit(train_tokens or 0).cast("long"),
            "base_score": annotation["log_counts"] - annotation["n_tokens"] * log_total,
        },
    )


def _build_lookup_requests(chunk_counts: DataFrame, key: str) -> DataFrame:
    grouped = chunk_counts.where(col(key).isNotNull()).groupBy(
        key, floor(col("chunk") / CHUNKS_PER_LANE).alias("lane")
    )
    return grouped.agg(
        F.sum("n").alias("n"),
        expr(f"bit_or(shiftleft(1L, chunk % {CHUNKS_PER_LANE})) AS askers"),
    )


def _fan_out_to_chunks(model_values: DataFrame) -> DataFrame:
    """Replicate each model value to every chunk that requested it."""
    exploded = model_values.withColumn(
        "seat", explode(sequence(lit(0), lit(CHUNKS_PER_LANE - 1)))
    )
    chunk_id = (col("lane") * CHUNKS_PER_LANE + col("seat")).cast("int")
    return exploded.where(getbit("askers", col("seat")) == 1).select(
        chunk_id.alias("chunk"), "gram", "word", "value"
    )


def _tokenize(batches: list[pa.RecordBatch]) -> pa.ChunkedArray:
    """Split each text into words plus an end token, the empty string produced by appending a trailing space."""
    token_lists = []
    for sub_batch in rebatch_by_size(batches, "data", SLAB_BYTES):
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(sub_batch["data"].cast(pa.string())), "", " "
        )
        token_lists.append(pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded)))
    return pa.chunked_array(token_lists, pa.list_(pa.string()))


def _extract_ngrams(batch: pa.RecordBatch, depth: int) -> np.ndarray:
    """Return the packed n-gram for every byte and end marker of each text, in order."""
    padded = [
        BOUNDARY * depth + text.lower() + BOUNDARY for text in batch["data"].to_pylist()
    ]
    end_offsets = np.cumsum([len(text) for text in padded], dtype=np.int64)
    is_valid_start = np.ones(end_offsets[-1], bool)
    is_valid_start[end_offsets[:, None] - np.arange(1, depth + 1)] = False
    ngrams = np.ndarray(
        end_offsets[-1], ">u8", b"".join([*padded, bytes(8)]), strides=(1,)
    ).astype(np.uint64)
    ngrams >>= 8 * (7 - depth)
    return ngrams.view(np.int64)[is_valid_start]


def _count_chunk(
    chunk_id: pa.Scalar, batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    ngram_counts, word_counts = [], []
    for batch in rebatch_by_size(batches, "data", BATCH_BYTES):
        for weight, rows in (
            (1, batch.filter(batch["learn"])),
            (0, batch.filter(pc.invert(batch["learn"]))),
        ):
            unique_values, counts = pc.value_counts(
                pc.list_flatten(_tokenize([rows]))
            ).flatten()
            word_counts.append(
                pa.table({"word": unique_values, "n": weight * counts.to_numpy()})
            )
            for sub_batch in rebatch_by_size([rows], "data", SLAB_BYTES):
                unique_values, counts = np.unique(
                    _extract_ngrams(sub_batch, depth), return_counts=True
                )
                ngram_counts.append(
                    pa.table({"gram": unique_values, "n": weight * counts})
                )
        ngram_counts = [_sum_counts(ngram_counts, "gram")]
        word_counts = [_sum_counts(word_counts, "word")]
        pa.default_memory_pool().release_unused()
    chunk_counts = pa.concat_tables(
        [*ngram_counts, *word_counts], promote_options="default"
    ).select(["gram", "word", "n"])
    yield from chunk_counts.add_column(
        0, "chunk", pa.repeat(chunk_id, len(chunk_counts))
    ).to_batches()


def _sum_counts(counts: list[pa.Table], key: str) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by(key, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def _score_chunk(chunk: pa.Table, model: pa.Table, depth: int) -> pa.Table:
    ngrams, words = (
        model.select([key, "value"]).drop_null() for key in ("gram", "word")
    )
    columns = (
        {key: chunk[key] for key in IDENTITY_COLUMNS}
        | _byte_scores(chunk, ngrams, depth)
        | _word_scores(chunk, words)
    )
    return pa.table(columns)


def _byte_scores(
    chunk: pa.Table, ngrams: pa.Table, depth: int
) -> dict[str, np.ndarray]:
    ngram_index = pd.Index(ngrams["gram"].to_numpy())
    log_probabilities = ngrams["value"].to_numpy()
    sizes, scores = [], []
    for batch in rebatch_by_size(chunk.to_batches(), "data", SLAB_BYTES):
        sizes.append(pc.binary_length(batch["data"]).to_numpy().astype(np.int64))
        scores.append(
            _sum_per_text(
                log_probabilities.take(
                    ngram_index.get_indexer(_extract_ngrams(batch, depth))
                ),
                sizes[-1] + 1,
            )
        )
    return {"n_bytes": np.concatenate(sizes), "score": np.concatenate(scores)}


def _word_scores(chunk: pa.Table, words: pa.Table) -> dict[str, np.ndarray]:
    counts = words["value"].to_numpy()
    in_vocab = (counts > 0).astype(np.int64)
    log_counts = np.log10(counts + 0.5)
    batch_results = []
    for batch in rebatch_by_size(chunk.to_batches(), "data", BATCH_BYTES):
        tokens = _tokenize([batch])
        lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
        word_indices = pc.index_in(pc.list_flatten(tokens), words["word"]).to_numpy()
        batch_results.append(
            (
                lengths,
                _sum_per_text(in_vocab[word_indices], lengths),
                _sum_per_text(log_counts[word_indices], lengths),
            )
        )
        pa.default_memory_pool().release_unused()
    return dict(
        zip(
            ("n_tokens", "n_known", "log_counts"),
            map(np.concatenate, zip(*batch_results)),
        )
    )


def _sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``, which must all be positive."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)
