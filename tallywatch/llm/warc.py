"""Read and write web pages as Zstandard WARC archives. Each task streams whole files, record by record."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count, groupby
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, sha2

from tallywatch.llm import files
from tallywatch.llm.frames import steps, utf8_bytes
from tallywatch.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    slice_batches,
)
from tallywatch.llm.warc_format import (
    ArchiveError,
    Record,
    read_records,
    serialize_record,
    start_archive,
)
from tallywatch.sources.scratch import materialize

SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 29
MAX_RECORD_BYTES = 1 << 30
TRAINING_RECORDS = 256
TRAINING_BYTES = 1 << 24
TRAINING_RECORD_BYTES = 1 << 14
# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_COLUMNS = {
    "file": "string",
    "offset": "long",
    "error": "string",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "url": "string",
    "page_id": "long",
    "refers_to_record": "string",
    "refers_to_page": "long",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Returns each ``file`` with its ``n_records``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id (nulls last) is written as a response, and all others,
    including duplicate rows, as revisits without a payload. Null html becomes an empty payload, the header
    for a null id or URL is omitted, and whitespace and control characters in URLs are percent-encoded.
    """
    spark = pages.sparkSession
    folder = files.create_folder(spark, folder)
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    df = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("data")
    )
    df = df.withColumn("digest", sha2("data", 256)).withColumn(
        "key", concat_ws(":", "digest", "page_id")
    )
    with steps(spark) as materializer:
        # Find duplicates using digests only, so that payloads are never shuffled on a skewed key.
        digests_df = materializer(
            df.filter(length("data") >= min_revisit_bytes).select(
                "key", "digest", "page_id"
            )
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("copies")
        )
        duplicates_df = digests_df.join(
            materializer(groups_df.filter("copies > 1")), "digest"
        )
        duplicates_df = materializer(
            duplicates_df.select("key", "first_id", "copies").distinct()
        )
        sorted_df = (
            df.repartition("key")
            .join(duplicates_df, "key", "left")
            .sortWithinPartitions("key", "url")
        )
        schema = "file string, n_records long"
        return materialize(
            map_partitions(sorted_df, _write_files, schema, folder, date, file_bytes)
        )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files in a folder into one row per record, with schema ``RECORD_COLUMNS``.

    Validates checksums, required headers, lengths and digests. An invalid record fails the job if ``strict``
    is set, and otherwise produces a row with only ``file``, ``offset`` and ``error``. Revisits have no
    ``payload``; their ``payload_bytes`` and hex SHA-256 ``payload_digest`` come from their headers.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())
    return map_partitions(
        files_df.select("path"), _read_files, schema, strict, max_record_bytes
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it references, or null if that record is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = records.filter(~is_revisit)
    payloads_df = non_revisits_df.select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    revisits_df = records.filter(is_revisit).drop("payload")
    referenced_df = payloads_df.join(
        revisits_df.select("refers_to_record").distinct(),
        "refers_to_record",
        "left_semi",
    )
    referenced_df = materialize(referenced_df.dropDuplicates(["refers_to_record"]))
    return non_revisits_df.unionByName(
        revisits_df.join(referenced_df, "refers_to_record", "left")
    )


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    pages = (page for batch in slice_batches(batches) for page in batch.to_pylist())
    records = (
        _build_page_record(page, occurrence, date)
        for _, group in groupby(pages, lambda page: page["key"])
        for occurrence, page in enumerate(group)
    )
    for file_index in count():
        if not (training_records := _take_training_records(records)):
            return
        with files.writing(
            folder, file_name := files.part_file_name(file_index, SUFFIX)
        ) as stream:
            compressor = start_archive(
                stream, [record[:TRAINING_RECORD_BYTES] for record in training_records]
            )
            for n_written, record in enumerate(
                chain(training_records, records), start=1
            ):
                stream.write(compressor.compress(record))
                if n_written >= len(training_records) and stream.tell() >= file_bytes:
                    break
        yield [file_name], [n_written]


def _take_training_records(records: Iterator[bytes]) -> list[bytes]:
    """Consume and return a file's first records, which are used to train its compression dictionary."""
    samples, n_bytes = [], 0
    while (
        len(samples) < TRAINING_RECORDS
        and n_bytes < TRAINING_BYTES
        and (record := next(records, None))
    ):
        samples.append(record)
        n_bytes += len(record)
    return samples


def _build_page_record(page: dict, occurrence: int, date: str) -> bytes:
    def make_record_id(page_id: int | None, occurrence: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page['digest'], page_id, occurrence))).urn}>"

    url = page["url"] and re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"]
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"], occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = HTTP_HEAD % len(page["data"])
    if not page["copies"] or (page["page_id"], occurrence) == (page["first_id"], 0):
        return serialize_record(headers, http_head + page["data"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["first_id"], 0),
        "Refers-To-Page-ID": page["first_id"],
    }
    return serialize_record(headers | revisit_headers, http_head)


def _read_files(
    batches: Batches, strict: bool, max_record_bytes: int
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for file_path in (path for batch in batches for path in batch["path"].to_pylist()):
        with files.open_input_stream(file_path) as stream:
            for offset, record in read_records(stream, max_record_bytes):
                if strict and isinstance(record, ArchiveError):
                    raise ArchiveError(f"{file_path} at byte {offset}: {record}")
                row = (
                    {"error": str(record)}
                    if isinstance(record, ArchiveError)
                    else _record_to_row(record)
                )
                rows.append({"file": file_path, "offset": offset, **row})
                buffered_bytes += len(row.get("payload") or b"") + len(file_path)
                if buffered_bytes >= SLICE_BYTES:
                    yield [[row.get(name) for row in rows] for name in RECORD_COLUMNS]
                    rows, buffered_bytes = [], 0
    yield [[row.get(name) for row in rows] for name in RECORD_COLUMNS]


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    row = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_long(headers.get("page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": _parse_long(headers.get("refers-to-page-id")),
    }
    if headers["warc-type"] != "revisit":
        payload = record.payload
        digest = hashlib.sha256(record.payload).hexdigest()
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    digest_match = re.fullmatch(
        r"sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "").lower()
    )
    content_length = _parse_long(record.http_headers.get("content-length"))
    return row | {
        "payload_bytes": content_length,
        "payload_digest": digest_match and digest_match[1],
    }


def _parse_long(text: str | None) -> int | None:
    is_number = re.fullmatch(r"-?[0-9]{1,19}", text or "")
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None
