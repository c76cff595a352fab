"""Incremental, reversible line-level deduplication across documents.

The index stores document-to-line-key references, exact reference counts, and sharded cuckoo filters of the currently
repeated keys. A line is joined against the exact counts only if it passes its shard's filter. Deleting documents
updates the counts and removes keys from the filters, leaving the index as if those documents had never been inserted.
Lines that were dropped only because of them are retained on subsequent runs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from morrowatt.llm.corpus import (
    IDENTITY_COLUMNS,
    annotate,
    doc_key,
    identity_columns,
    text_bytes,
)
from morrowatt.llm.cuckoo import CuckooFilter
from morrowatt.llm.scale import (
    ScratchSpace,
    hash_bucket,
    lookup_join,
    salted_join,
    reliable_checkpoint,
    shuffle_partitions,
)
from morrowatt.sources.files import FilePath

# A line key is stored as the two halves of its 128-bit BLAKE2 digest.
LINE_KEY = ["high", "low"]
LINE_SCHEMA = "doc_key long, text_key long, line int, high long, low long"
TABLE_SCHEMAS = {
    "references": "high long, low long, doc_key long",
    "counts": "high long, low long, n_docs long, keeper long",
    "filters": "shard int, tags binary",
}
PROBES_PER_TASK = 500_000
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for a repeated line key: at least ``min_chars`` code points, in at least ``min_documents`` documents.

    The key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    """

    min_chars: int = 40
    min_documents: int = 5


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index and deduplicate ``docs`` in a single call; see ``LineIndex.deduplicate``."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).deduplicate(docs)


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index. Updates return a new instance, so a failed update leaves the original intact."""

    rule: LineDedupRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        rule: LineDedupRule = LineDedupRule(),
        shards: int | None = None,
    ) -> LineIndex:
        """Create an empty index. ``shards`` defaults to the shuffle partition count and cannot be changed later."""
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(rule, shards or shuffle_partitions(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = json.loads(FilePath(spark, f"{path}/settings.json").read_text())
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(LineDedupRule(**settings["rule"]), settings["shards"], **tables)

    def save(self, path: str) -> None:
        """Save the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = json.dumps({"rule": asdict(self.rule), "shards": self.shards})
        FilePath(self.counts.sparkSession, f"{path}/settings.json").write_text(settings)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add the documents' lines to the index. Each id counts once per key, so inserts are idempotent."""
        incoming_references = (
            _hash_lines(docs, self.rule.min_chars)
            .select(*LINE_KEY, "doc_key")
            .distinct()
        )
        new_references = reliable_checkpoint(
            incoming_references.join(
                self.references, [*LINE_KEY, "doc_key"], "left_anti"
            )
        )
        counts = _merge_counts(
            self.counts.unionByName(_references_to_counts(new_references))
        )
        return self._with(self.references.unionByName(new_references), counts)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        deleted_doc_keys = reliable_checkpoint(
            doc_ids.select(doc_key().alias("doc_key")).distinct()
        )
        affected_line_keys = reliable_checkpoint(
            self.references.join(deleted_doc_keys, "doc_key", "left_semi")
            .select(LINE_KEY)
            .distinct()
        )
        references = reliable_checkpoint(
            self.references.join(deleted_doc_keys, "doc_key", "left_anti")
        )
        updated_counts = _merge_counts(
            _references_to_counts(
                lookup_join(references, affected_line_keys, LINE_KEY, ["doc_key"])
            )
        )
        return self._with(
            references,
            self.counts.join(affected_line_keys, LINE_KEY, "left_anti").unionByName(
                updated_counts
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove repeated lines from ``text``, keeping each only in the highest-id indexed document that contains it.

        Lines are split on line feeds. Adds ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based line
        numbers). Null or empty text counts as one empty line and is left unchanged. See ``corpus`` for other edge cases.
        """

        def build_results(annotation: Column) -> dict[str, Column]:
            return {
                "text": _remove_lines(col("text"), annotation["lines"]),
                "n_lines": size(split(coalesce(col("text"), lit("")), "\n")).cast(
                    "long"
                ),
                "dropped_lines": coalesce(annotation["lines"], array()),
            }

        return annotate(docs, self._dropped_lines(docs), build_results)

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Like ``deduplicate``, but update ``text`` without adding columns."""
        dropped_lines = self._dropped_lines(docs)
        return annotate(
            docs,
            dropped_lines,
            lambda annotation: {
                "text": _remove_lines(col("text"), annotation["lines"])
            },
        )

    def _dropped_lines(self, docs: DataFrame) -> DataFrame:
        with ScratchSpace(docs.sparkSession, "lines") as scratch:
            candidates = scratch.table(
                self._admitted(scratch.table(_hash_lines(docs, self.rule.min_chars)))
            )
            duplicates = salted_join(
                candidates,
                self._repeated(self.counts),
                LINE_KEY,
                [*IDENTITY_COLUMNS, "line"],
            )
            dropped_by_doc = duplicates.filter(col("doc_key") != col("keeper")).groupBy(
                IDENTITY_COLUMNS
            )
            return reliable_checkpoint(
                dropped_by_doc.agg(sort_array(collect_set("line")).alias("lines"))
            )

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.rule.min_documents)

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards)).cast("int")

    def _with(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """Return a new index with the given references and counts, and filters updated to match."""
        counts = reliable_checkpoint(counts)
        old_keys = self._repeated(self.counts).select(
            *LINE_KEY, lit(True).alias("before")
        )
        new_keys = self._repeated(counts).select(*LINE_KEY, lit(True).alias("after"))
        keys = (
            old_keys.join(new_keys, LINE_KEY, "full")
            .fillna(False)
            .withColumn("shard", self._shard())
        )
        cogrouped = keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = reliable_checkpoint(
            cogrouped.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"])
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def _admitted(self, lines: DataFrame) -> DataFrame:
        """Return the lines that pass their shard's filter. Large shards are salted (``lane``) to mitigate skew."""
        lines = lines.withColumn("shard", self._shard())
        rows_per_salt = min(PROBES_PER_TASK, 1 + 2 * lines.count() // self.shards)
        salts_per_shard = lines.groupBy("shard").agg(
            ceil(count("*") / rows_per_salt).cast("int").alias("lanes")
        )
        salt_counts = broadcast(reliable_checkpoint(salts_per_shard))
        probes = lines.join(salt_counts, "shard").withColumn(
            "lane", hash_bucket(col("lanes"), *IDENTITY_COLUMNS, "line")
        )
        filters = self.filters.join(salt_counts, "shard").select(
            "shard", "tags", explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        )
        cogrouped = (
            probes.drop("lanes")
            .groupBy("shard", "lane")
            .cogroup(filters.groupBy("shard", "lane"))
        )
        return cogrouped.applyInArrow(_probe_filter, LINE_SCHEMA)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, line_numbers, digests = [], [], bytearray()
            for row_index, text in enumerate(batch["data"]):
                for line_number, key in enumerate(
                    map(bytes.strip, text.as_py().lower().split(b"\n"))
                ):
                    if (
                        len(key) >= 4 * min_chars
                        or len(key.translate(None, UTF8_CONTINUATION_BYTES))
                        >= min_chars
                    ):
                        row_indices.append(row_index)
                        line_numbers.append(line_number)
                        digests += hashlib.blake2b(key, digest_size=16).digest()
            high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            identity_arrays = {
                key: batch[key].take(pa.array(row_indices, pa.int32()))
                for key in IDENTITY_COLUMNS
            }
            yield pa.record_batch(
                identity_arrays
                | {"line": pa.array(line_numbers, pa.int32()), "high": high, "low": low}
            )

    return docs.select(*identity_columns(), text_bytes().alias("data")).mapInArrow(
        hash_batches, LINE_SCHEMA
    )


def _references_to_counts(references: DataFrame) -> DataFrame:
    return references.select(
        *LINE_KEY, lit(1).cast("long").alias("n_docs"), col("doc_key").alias("keeper")
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(LINE_KEY).agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )


def _update_filter(keys: pa.Table, filter_table: pa.Table) -> pa.Table:
    """Apply key removals and additions to a shard's filter, building it from the exact keys if it is new or overflows."""
    if not len(keys):
        return filter_table
    hashes, was_repeated, is_repeated = (
        keys[name].to_numpy() for name in ("low", "before", "after")
    )
    cuckoo_filter = (
        CuckooFilter.from_bytes(filter_table["tags"][0].as_py())
        if len(filter_table)
        else None
    )
    if cuckoo_filter is not None:
        cuckoo_filter.remove(hashes[was_repeated & ~is_repeated])
    if cuckoo_filter is None or not cuckoo_filter.add(
        hashes[is_repeated & ~was_repeated]
    ):
        cuckoo_filter = CuckooFilter.of(hashes[is_repeated])
    return pa.table({"shard": keys["shard"][:1], "tags": [cuckoo_filter.to_bytes()]})


def _probe_filter(lines: pa.Table, filter_table: pa.Table) -> pa.Table:
    lines = lines.select([*IDENTITY_COLUMNS, "line", *LINE_KEY])
    if not len(filter_table):
        return lines[:0]
    return lines.filter(
        CuckooFilter.from_bytes(filter_table["tags"][0].as_py()).contains(
            lines["low"].to_numpy()
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines by expanding the sorted ``line_numbers`` into a boolean mask, keeping the cost linear in text size."""

    def build_mask_segment(line_number: Column, index: Column) -> Column:
        num_retained = line_number - coalesce(get(line_numbers, index - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(False), num_retained), True)

    drop_mask = flatten(transform(line_numbers, build_mask_segment))
    retained_lines = zip_with(
        split(text, "\n"),
        drop_mask,
        lambda line, is_dropped: when(is_dropped, None).otherwise(line),
    )
    return when(line_numbers.isNull(), text).otherwise(array_join(retained_lines, "\n"))
