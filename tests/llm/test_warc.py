import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from morrowatt.llm import warc
from tests.llm.support import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(warc.GZIP_WINDOW)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def make_resource_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_all_records(spark, archive_dir):
    return warc.read_records(
        warc.read_index(spark, str(archive_dir)), str(archive_dir)
    ).collect()


def test_round_trip_preserves_pages(spark, tmp_path):
    # Synthetic inputs: a URL that attempts header injection and a page that mimics WARC records.
    malicious_url = "http://example.com/a b\r\nWARC-Type: x"
    warc_like_html = make_resource_record(1, b"inner").decode() * 3
    multibyte_html = "é" * 50
    small_html = "x" * 99
    large_html = generate_text(1, 300_000)
    pages = [
        (5, "http://example.com/?q=1", multibyte_html),
        (2, malicious_url, multibyte_html),
        (2, malicious_url, multibyte_html),
        (None, None, multibyte_html),
    ]
    pages += [
        (6, "", small_html),
        (7, None, small_html),
        (8, None, None),
        (9, None, ""),
        (10, None, warc_like_html),
        (11, None, large_html),
    ]
    paths_df = warc.write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)).coalesce(1),
        str(tmp_path / "streams"),
    )
    [(archive_path,)] = paths_df.collect()
    [summary] = warc.normalize_archives(paths_df, str(tmp_path / "seekable")).collect()

    [decompressed] = iter_gzip_members(Path(archive_path).read_bytes())
    members = list(
        iter_gzip_members((tmp_path / "seekable" / summary.archive).read_bytes())
    )
    assert (len(members), summary.n_records, b"".join(members)) == (
        len(pages),
        len(pages),
        decompressed,
    )

    records = read_all_records(spark, tmp_path / "seekable")
    assert Counter(record.page_id for record in records) == Counter(
        page[0] for page in pages
    )
    by_id = {record.page_id: record for record in records}
    for page_id, _, html in pages:
        record, payload = by_id[page_id], (html or "").encode()
        revisit = ("revisit", 2, by_id[2].record_id, b"")
        response = ("response", None, None, payload)
        expected = revisit if page_id in (5, None) else response
        assert (
            record.record_type,
            record.refers_to,
            record.refers_to_record,
            record.payload,
        ) == expected
        assert record.declared_bytes == len(payload)
        assert record.declared_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    assert (by_id[5].url, by_id[7].url) == ("http://example.com/?q=1", "about:blank")


def test_archives_roll_over_at_size_limit(spark, tmp_path):
    pages_df = table(
        spark, PAGES_SCHEMA, [(i, None, generate_text(i, 200)) for i in range(9)]
    ).coalesce(1)
    paths_df = warc.write_archives(
        pages_df, str(tmp_path / "streams"), archive_bytes=5000
    )
    assert [
        row.n_records
        for row in warc.normalize_archives(paths_df, str(tmp_path / "out")).collect()
    ] == [3, 3, 3]


def test_reads_external_archives_by_offset_regardless_of_compression(spark, tmp_path):
    blocks = [bytes(range(256)), b"", b"\r\n\r\nWARC/1.0\r\n"]
    data = b"".join(make_resource_record(i, block) for i, block in enumerate(blocks))
    (source_dir := tmp_path / "the crawl").mkdir()
    (source_dir / "whole.warc.gz").write_bytes(gzip.compress(data))
    (source_dir / "cut.warc.gz").write_bytes(
        gzip.compress(data[:100]) + gzip.compress(data[100:])
    )
    (source_dir / "plain.warc").write_bytes(data)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert (
            warc.normalize_archives(
                warc.list_archives(spark, str(source_dir)), output_dir
            ).count()
            == 3
        )
    assert Counter(
        bytes(record.payload) for record in read_all_records(spark, output_dir)
    ) == dict.fromkeys(blocks, 3)
    selected_records = warc.read_records(
        warc.read_index(spark, output_dir).filter("record_id = '<urn:x:2>'"), output_dir
    ).collect()
    assert [record.payload for record in selected_records] == [blocks[2]] * 3


def test_truncated_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    # Deliberately truncate the archive.
    (tmp_path / "short.warc.gz").write_bytes(
        gzip.compress(
            (make_resource_record(1, b"whole") + make_resource_record(2, b"x" * 99))[
                :-50
            ]
        )
    )
    paths_df = table(
        spark, "path string", [(str(tmp_path / "short.warc.gz"),), (None,)]
    )
    with pytest.raises(PythonException, match="after 1 records"):
        warc.normalize_archives(paths_df, str(tmp_path / "strict"))
    assert list((tmp_path / "strict").iterdir()) == []
    [summary] = warc.normalize_archives(
        paths_df, str(tmp_path / "lenient"), strict=False
    ).collect()
    assert (summary.n_records, summary.error) == (
        1,
        "a record is shorter than it declares",
    )
    assert [
        record.payload for record in read_all_records(spark, tmp_path / "lenient")
    ] == [b"whole"]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.normalize_archives(
        warc.write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path / "in")),
        str(tmp_path / "out"),
    )
    assert read_all_records(spark, tmp_path / "out") == []


def test_retried_task_writes_identical_files_regardless_of_row_order(spark, tmp_path):
    def write_and_read_files(dir_name, pages):
        pages_df = table(spark, PAGES_SCHEMA, pages).coalesce(1)
        output_dir = tmp_path / dir_name
        warc.write_archives(
            pages_df,
            str(output_dir),
            datetime(2020, 1, 1, tzinfo=UTC),
            archive_bytes=2000,
        )
        return {path.name: path.read_bytes() for path in output_dir.iterdir()}

    pages = [
        (i // 3, f"http://example.com/{i}", generate_text(i // 2, 30))
        for i in range(12)
    ]
    first_run = write_and_read_files("first", pages)
    assert (
        len(first_run) > 1 and write_and_read_files("second", pages[::-1]) == first_run
    )
