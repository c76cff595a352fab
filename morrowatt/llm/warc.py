"""Write web pages as WARC archives, make gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
``normalize_archives`` does this once, rewriting each record as a separate gzip member and storing the offsets in a
sidecar index, which gives any task random access to any record.

Tasks open files through Arrow, so folders may be shared mounts or ``hdfs``, ``s3`` or ``gs`` URIs. Writes are atomic
and idempotent: a file appears at its final path only when complete, and a retried task rewrites the same file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, sha2, when

from morrowatt.llm.arrays import rebatch_by_size
from morrowatt.llm.corpus import doc_key, text_bytes
from morrowatt.llm.scale import lookup_join, reliable_checkpoint
from morrowatt.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    parse_header_fields,
    build_page_record,
    split_records,
)
from morrowatt.sources.files import FilePath

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BATCH_BYTES = 4 << 20
SIDECAR_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
# Maps output columns to the WARC header fields they are read from.
FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
    "refers_to": "refers-to-page-id",
}
NUMBER_COLUMNS = ("page_id", "refers_to", "declared_bytes")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` to single-stream gzip archives and return their ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id gets the response record
    and the rest get revisit records. Null HTML is written as empty, a null URL as ``about:blank``, and a null id ranks
    last and reads back as null. Duplicate rows produce duplicate records, empty input produces no archives, and other
    columns are ignored. ``folder`` must not already exist.
    """
    if FilePath(pages.sparkSession, folder).exists():
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id",
        doc_key("page_id").alias("rank"),
        make_valid_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumns({"size": octet_length("payload"), "digest": sha2("payload", 256)})
    by_digest = payloads.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    refers_to = when(col("first") < col("rank"), col("first")).alias("refers_to")
    record_rows = lookup_join(
        payloads, reliable_checkpoint(originals), ["digest"], ["rank"], "left"
    ).select("page_id", "url", "payload", "size", "digest", refers_to)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_size(batches, "payload", BATCH_BYTES)
            for row in batch.to_pylist()
        )
        records = (build_page_record(**row, date=date) for row in rows)
        for file_idx, first_record in enumerate(records):
            path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{file_idx:03d}.warc.gz"
            _write_stream(
                itertools.chain([first_record], records),
                path,
                archive_bytes,
                compression_level,
            )
            yield pa.record_batch({"path": [path]})

    # Sort for deterministic file boundaries, since the output may mix files from different attempts of the same task.
    return reliable_checkpoint(
        record_rows.sortWithinPartitions("page_id", "digest", "url").mapInArrow(
            write_partition, "path string"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalize_archives(
    archives: DataFrame, folder: str, compression_level: int = 3, strict: bool = True
) -> DataFrame:
    """Rewrite each archive in ``path`` with one gzip member per record and a sidecar index, using constant memory.

    Inputs may be single-stream gzip, multi-member gzip with any member boundaries, or uncompressed. Returns ``source``,
    the name of the new ``archive`` in ``folder``, ``n_records`` and ``error``. A corrupt input fails the job if
    ``strict``; otherwise its complete records are indexed and the error is reported. Null and duplicate paths are
    skipped.
    """

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            stem = (
                posixpath.basename(source)
                .removesuffix(".gz")
                .removesuffix(".warc")
                .lstrip("._")
            )
            name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            count, error = _normalize_archive(
                source, folder, name, compression_level, strict
            )
            error = pa.array([error], pa.string())
            yield pa.record_batch(
                {
                    "source": [source],
                    "archive": [name],
                    "n_records": [count],
                    "error": error,
                }
            )

    FilePath(archives.sparkSession, folder).make_folder()
    paths = reliable_checkpoint(archives.select("path").dropna().distinct())
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "path")
    return reliable_checkpoint(
        partitioned_paths.mapInArrow(
            normalize, "source string, archive string, n_records long, error string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, returning one ``INDEX_SCHEMA`` row per record."""
    return (
        spark.read.schema(INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{SIDECAR_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read only the records listed in ``index``, seeking to each by offset.

    Returns the ``FIELD_COLUMNS``, the ``payload`` (the HTTP body as stored, or the whole block for non-HTTP records)
    and ``declared_bytes``, the HTTP Content-Length. Missing fields are null.
    """
    column_names = [*FIELD_COLUMNS, "declared_bytes"]
    schema = pa.schema(
        [*((name, pa.string()) for name in column_names), ("payload", pa.binary())]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        rows, buffered_bytes = [], 0
        for archive, members in itertools.groupby(entries, key=lambda entry: entry[0]):
            fs, path = _resolve_uri(f"{folder}/{archive}")
            with fs.open_input_file(path) as file:
                for _, offset, length in members:
                    record = zlib.decompress(file.read_at(length, offset), GZIP_WINDOW)
                    rows.append(_record_to_row(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    columns_ddl = ", ".join(f"{name} string" for name in column_names)
    records = index.select("archive", "offset", "length").mapInArrow(
        read_partition, f"{columns_ddl}, payload binary"
    )
    return records.withColumns(
        {name: col(name).try_cast("long") for name in NUMBER_COLUMNS}
    )


def _write_stream(
    records: Iterable[bytes], path: str, remaining_bytes: int, compression_level: int
) -> None:
    """Write records to a single gzip stream until their uncompressed size reaches ``remaining_bytes``."""
    with _atomic_write(path) as file:
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WINDOW)
        for record in records:
            file.write(compressor.compress(record))
            if (remaining_bytes := remaining_bytes - len(record)) <= 0:
                break
        file.write(compressor.flush())


def _normalize_archive(
    source: str, folder: str, name: str, compression_level: int, strict: bool
) -> tuple[int, str | None]:
    fs, path = _resolve_uri(source)
    count = offset = 0
    with (
        io.BufferedReader(fs.open_input_stream(path, compression=None)) as raw,
        _atomic_write(f"{folder}/{name}{SIDECAR_SUFFIX}") as sidecar,
        _atomic_write(f"{folder}/{name}") as archive,
    ):
        decompressed = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2)[:2] == GZIP_MAGIC
            else raw
        )
        try:
            for header, fields, block in split_records(decompressed):
                compressor = zlib.compressobj(compression_level, wbits=GZIP_WINDOW)
                parts = itertools.chain([header], block, [RECORD_END])
                length = sum(
                    archive.write(compressor.compress(part)) for part in parts
                ) + archive.write(compressor.flush())
                entry = {"archive": name, "offset": offset, "length": length}
                entry |= {
                    column: fields.get(FIELD_COLUMNS[column])
                    for column in ("record_id", "record_type", "url")
                }
                sidecar.write(json.dumps(entry).encode() + b"\n")
                count, offset = count + 1, offset + length
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            if strict:
                raise CorruptArchiveError(
                    f"{source}, after {count} records: {exc}"
                ) from exc
            return count, str(exc)
    return count, None


def _record_to_row(record: bytes) -> dict[str, str | bytes | None]:
    _, fields, chunks = next(split_records(io.BytesIO(record)))
    payload, http_headers = b"".join(chunks), {}
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = parse_header_fields(header)
    row = {column: fields.get(field) for column, field in FIELD_COLUMNS.items()}
    return row | {
        "declared_bytes": http_headers.get("content-length"),
        "payload": payload,
    }


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI.

    ``file:`` URIs are handled separately because Spark leaves their paths unescaped, which Arrow's parser would reject.
    """
    if uri.startswith("file:") or "://" not in uri:
        return pyarrow.fs.LocalFileSystem(), posixpath.abspath(
            uri.removeprefix("file:")
        )
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_uri(uri)
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with file:
            yield file
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
