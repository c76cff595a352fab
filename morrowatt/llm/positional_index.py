"""A positional inverted index with phrase and proximity search, using only DataFrame operations."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    getbit,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from morrowatt.llm.corpus import IDENTITY_COLUMNS, identity_columns
from morrowatt.llm.scale import lookup_join, reliable_checkpoint, stored

# Any non-alphanumeric ASCII character is a word separator.
SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]"
POSTINGS_SCHEMA = "term string, doc_key long, text_key long, position int"
POSITION_KEY = [*IDENTITY_COLUMNS, "position"]
CANDIDATE_KEY = [*IDENTITY_COLUMNS, "phrase_id", "length", "origin"]
# Prefilter bitmap size: the maximum number of 64-bit rows, and the number of consecutive words hashed to one bit.
PREFILTER_ROWS = 1 << 20
PREFILTER_BLOCK_WORDS = 32


def tokenize(text: Column) -> Column:
    """Split text into index terms, lowercasing only A-Z. Null text yields an empty array."""
    return transform(_split_words(text), _ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting per word occurrence. Each file holds the posting lists for one task's documents."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str) -> PositionalIndex:
        """Index all of ``docs`` into a new directory, without a shuffle."""
        words = docs.select(*identity_columns(), "text").select(
            *IDENTITY_COLUMNS,
            posexplode(_split_words(col("text"))).alias("position", "word"),
        )
        postings = words.select(_ascii_lower(col("word")).alias("term"), *POSITION_KEY)
        # Sorting by hash clusters each term's postings as well as sorting by term, and lets Spark use radix sort.
        return cls(stored(postings.sortWithinPartitions(F.hash("term")), index_dir))

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> PositionalIndex:
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(index_dir))

    def word_counts(self) -> DataFrame:
        """Return ``n_words`` per document identity, omitting documents with no words."""
        return self.postings.groupBy(IDENTITY_COLUMNS).agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every in-order occurrence of each phrase's ``terms``, allowing at most ``slop`` intervening words.

        Returns the identity columns, ``phrase_id``, the shortest word range ``[start, stop)`` for each start, and
        ``extra_words`` (0 for an exact match). Phrase ids must be unique. A phrase without terms matches nothing.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_terms = self._by_rarity(phrases)
        candidates = reliable_checkpoint(
            self._where_rarest_terms_meet(query_terms, slop)
        )
        expected_postings = lookup_join(
            candidates,
            query_terms.select("phrase_id", "offset", "term"),
            ["phrase_id"],
            CANDIDATE_KEY,
        )
        expected_postings = expected_postings.withColumn(
            "drift", _slop_offsets(lit(slop))
        ).withColumn("position", col("origin") + col("offset") + col("drift"))
        hits = expected_postings.join(
            _prefilter_postings(self.postings, expected_postings).distinct(),
            [*POSITION_KEY, "term"],
        )
        candidate_hits = hits.groupBy(CANDIDATE_KEY).agg(
            sort_array(collect_list(struct("offset", "drift"))).alias("seen")
        )
        return (
            _match_terms_in_order(candidate_hits)
            .filter(col("extra_words") <= slop)
            .distinct()
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ``rarity`` (1 is the rarest), dropping phrases with out-of-vocabulary terms."""
        query_terms = reliable_checkpoint(
            phrases.select(
                "phrase_id",
                size("terms").alias("length"),
                posexplode("terms").alias("offset", "term"),
            )
        )
        vocabulary = query_terms.select("term").distinct()
        frequencies = reliable_checkpoint(
            lookup_join(self.postings, vocabulary, ["term"], POSITION_KEY)
            .groupBy("term")
            .count()
        )
        phrase_window = Window.partitionBy("phrase_id")
        ranked = lookup_join(
            query_terms, frequencies, ["term"], ["phrase_id"]
        ).withColumns(
            {
                "rarity": row_number().over(phrase_window.orderBy("count", "offset")),
                "known": count("*").over(phrase_window),
            }
        )
        return reliable_checkpoint(
            ranked.filter(col("known") == col("length")).drop("known", "count")
        )

    def _where_rarest_terms_meet(self, query_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the posting lists of each phrase's two rarest terms, aligned on the implied phrase start."""
        rarity = col("rarity")
        rare_postings = lookup_join(
            self.postings, query_terms.filter(rarity <= 2), ["term"], POSITION_KEY
        )
        aligned_postings = rare_postings.withColumn(
            "drift", _slop_offsets((rarity - 1) * slop)
        ).withColumn("origin", col("position") - col("offset") - col("drift"))
        candidates = aligned_postings.groupBy(CANDIDATE_KEY).agg(
            F.min(rarity).alias("rarest"), F.max(rarity).alias("second")
        )
        return candidates.filter(
            (col("rarest") == 1) & (col("second") == least("length", lit(2)))
        ).select(CANDIDATE_KEY)


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), SEPARATOR_PATTERN), "")


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but also changes other letters, so it is used on ASCII words only."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _slop_offsets(slop: Column) -> Column:
    return explode(sequence(-slop, slop))


def _prefilter_postings(postings: DataFrame, expected_postings: DataFrame) -> DataFrame:
    """Keep postings near an expected position, allowing false positives.

    Broadcasting a bounded-size bitmap avoids shuffling the remaining postings.
    """
    block_hash = xxhash64(
        *IDENTITY_COLUMNS, floor(col("position") / PREFILTER_BLOCK_WORDS)
    )
    address_cols = {
        "sieve_row": pmod(shiftright(block_hash, 6), PREFILTER_ROWS),
        "sieve_bit": pmod(block_hash, 64).cast("int"),
    }
    bitmap = (
        expected_postings.withColumns(address_cols)
        .groupBy("sieve_row")
        .agg(expr("bit_or(shiftleft(1L, sieve_bit)) AS bits"))
    )
    joined = postings.withColumns(address_cols).join(broadcast(bitmap), "sieve_row")
    return joined.filter(getbit("bits", col("sieve_bit")) == 1).select(postings.columns)


def _match_terms_in_order(candidate_hits: DataFrame) -> DataFrame:
    """From each occurrence of a phrase's first term, greedily match the remaining terms in order, earliest first."""

    def advance_match(acc: Column, hit: Column) -> Column:
        is_next_term = (hit["offset"] == acc["offset"] + 1) & (
            hit["drift"] >= acc["drift"]
        )
        return when(is_next_term, hit).otherwise(acc)

    first = col("first")
    last = col("last")
    origin = col("origin")
    return (
        candidate_hits.withColumn(
            "first", explode(F.filter("seen", lambda hit: hit["offset"] == 0))
        )
        .withColumn("last", aggregate("seen", first, advance_match))
        .filter(last["offset"] == col("length") - 1)
        .select(
            *IDENTITY_COLUMNS,
            "phrase_id",
            (origin + first["drift"]).alias("start"),
            (origin + col("length") + last["drift"]).alias("stop"),
            (last["drift"] - first["drift"]).alias("extra_words"),
        )
    )
