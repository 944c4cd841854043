"""Tests for WARC reading and writing, using synthetic pages, URLs and deliberately corrupted archives."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallywatch.llm import queries, queries_sql
from tallywatch.llm.warc import read_archives, resolve_revisits, write_archives
from tallywatch.llm.warc_format import serialize_record
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
RECORD = serialize_record(HEADERS, b"hello")


def make_pages_df(spark, rows, url="http://example.com/"):
    return make_documents_df(spark, rows, ("page_id", "html")).withColumn(
        "url", lit(url).cast("string")
    )


def test_edge_case_pages_round_trip(spark, target):
    rows = make_edge_case_rows(
        generate_text(1, 40),
        generate_text(2, 400_000),
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(1, 40),
    )
    write_archives(
        make_pages_df(spark, rows, "http://example.com/a b\r\nWARC-Type: é"), target
    )
    records_df = resolve_revisits(read_archives(spark, target))
    expected_url = "http://example.com/a%20b%0D%0AWARC-Type:%20é"
    assert_rows(
        records_df.select("page_id", "payload", "url"),
        [(n, (html or "").encode(), expected_url) for n, html in rows],
    )


def test_large_duplicate_payloads_become_revisits_of_lowest_page_id(spark, target):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (7, large_html),
        (3, large_html),
        (3, large_html),
        (None, large_html),
        (1, small_html),
        (2, small_html),
        (4, None),
        (5, ""),
    ]
    write_archives(make_pages_df(spark, rows, None), target)
    records_df = read_archives(spark, target)
    revisits = [(n, "revisit", 3, 100) for n in (7, 3, None)]
    responses = [
        (n, "response", None, size)
        for n, size in [(3, 100), (1, 99), (2, 99), (4, 0), (5, 0)]
    ]
    assert_rows(
        records_df.select("page_id", "record_type", "refers_to_page", "payload_bytes"),
        revisits + responses,
    )
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_files_roll_over_and_start_with_zstd_dictionary(spark, target):
    pages_df = make_pages_df(spark, [(n, generate_text(n, 60)) for n in range(1500)])
    manifest = write_archives(pages_df, target, file_bytes=1).collect()
    assert sum(file.n_records for file in manifest) == 1500 and len(manifest) >= 6
    content = (
        Path(target) / max(manifest, key=lambda file: file.n_records).file
    ).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    first_frame = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(content[8 + size :])
    )
    assert first_frame.count(b"WARC/1.1\r\n") == 1
    assert read_archives(spark, target).count() == 1500
    with pytest.raises(FileExistsError):
        write_archives(pages_df, target)


def test_corrupt_records_report_errors_without_affecting_valid_records(spark, tmp_path):
    sha1 = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    valid_frame = zstandard.compress(
        serialize_record({**HEADERS, "WARC-Block-Digest": f"sha1:{sha1}"}, b"hello")
    )
    checksummed_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frames = {
        "not a WARC": zstandard.compress(b"hello"),
        "missing header warc-date": zstandard.compress(
            RECORD.replace(b"WARC-Date", b"Other")
        ),
        "declared length": zstandard.compress(
            RECORD.replace(b"Length: 5", b"Length: 4")
        ),
        "one record": zstandard.compress(RECORD * 2),
        "digest": zstandard.compress(
            serialize_record({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"x")
        ),
        "more than": zstandard.compress(serialize_record(HEADERS, bytes(1 << 20))),
        "checksum": checksummed_frame[:-1] + bytes([checksummed_frame[-1] ^ 1]),
    }
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame
        + skippable_frame
        + b"".join(corrupt_frames.values())
        + valid_frame
        + valid_frame[:-2]
    )
    records_df = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1000
    )
    first_valid, *corrupt_records, last_valid, truncated = sorted(
        records_df.collect(), key=lambda record: record.offset
    )
    assert (
        first_valid.payload == last_valid.payload == b"hello"
        and "ends inside a frame" in truncated.error
    )
    assert [
        error in record.error
        for error, record in zip(corrupt_frames, corrupt_records, strict=True)
    ] == [True] * len(corrupt_frames)
    with pytest.raises(PythonException, match="not a WARC"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, target):
    assert write_archives(make_pages_df(spark, []), target).isEmpty()
    assert read_archives(spark, target).isEmpty()


def test_archived_pages_matches_sql(spark, sample_source):
    assert_matches_sql(
        queries.archived_pages(spark, sample_source),
        queries_sql.ARCHIVED_PAGES,
        sample_source,
    )
