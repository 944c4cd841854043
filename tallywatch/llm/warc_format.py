"""Read and write Zstandard-compressed WARC files: an optional dictionary, then one frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# RFC 8878 magic numbers for data frames and the 16 skippable frame types. WARC files store their
# compression dictionary in one of the skippable types.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
RUN_LENGTH_BLOCK = 1

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
DICTIONARY_BYTES = 1 << 15


class ArchiveError(ValueError):
    """An archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record: WARC and HTTP headers, keyed by lowercase name, and the payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"\r\n".join([VERSIONS[-1], *lines]) + BLANK_LINE + block + BLANK_LINE


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples`` and return a compressor that uses it.

    If there are too few samples, write nothing and return a compressor without a dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    stream.write(
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_records(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Record | ArchiveError]]:
    """Yield ``(offset, record)``, or ``(offset, error)`` for an invalid record. Stop after a framing error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(stream):
            magic = int.from_bytes(frame[:4], "little")
            if magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = _build_decompressor(frame[8:], max_bytes)
            elif magic == FRAME_MAGIC:
                try:
                    yield offset, _parse_record(
                        _decompress_frame(decompressor, frame, max_bytes)
                    )
                except ArchiveError as error:
                    yield offset, error
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield offset, ArchiveError(str(error))


def _read_frame(stream: BinaryIO) -> bytes:
    """Read one frame by following its block headers, without decompressing. Return empty bytes at EOF."""

    def read_exact(num_bytes: int) -> bytes:
        if len(data := stream.read(num_bytes)) < num_bytes:
            raise ArchiveError("the file ends inside a frame")
        return data

    if not (prefix := stream.read(1)):
        return b""
    prefix += read_exact(4)
    magic = int.from_bytes(prefix[:4], "little")
    if magic in SKIPPABLE_MAGICS:
        prefix += read_exact(3)
        return prefix + read_exact(int.from_bytes(prefix[4:], "little"))
    if magic != FRAME_MAGIC:
        raise ArchiveError("not a Zstandard frame")
    chunks = [prefix + read_exact(zstandard.frame_header_size(prefix) - len(prefix))]
    is_last = False
    while not is_last:
        header_bits = int.from_bytes(header := read_exact(3), "little")
        is_last = header_bits & 1
        block_type = header_bits >> 1 & 3
        block_size = header_bits >> 3
        chunks += [
            header,
            read_exact(1 if block_type == RUN_LENGTH_BLOCK else block_size),
        ]
    if zstandard.get_frame_parameters(chunks[0]).has_checksum:
        chunks.append(read_exact(4))
    return b"".join(chunks)


def _build_decompressor(
    dict_bytes: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_bytes[:4], "little") == FRAME_MAGIC:
        dict_bytes = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_bytes, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    chunks, size = [], 0
    try:
        for chunk in decompressor.read_to_iter(frame):
            if (size := size + len(chunk)) > max_bytes:
                raise ArchiveError(f"a frame holds more than {max_bytes} bytes")
            chunks.append(chunk)
    except zstandard.ZstdError as error:
        raise ArchiveError(str(error)) from error
    return b"".join(chunks)


def _parse_record(data: bytes) -> Record:
    raw_headers, _, body = data.partition(BLANK_LINE)
    version, *lines = raw_headers.split(b"\r\n")
    if version not in VERSIONS:
        raise ArchiveError("not a WARC record")
    if not all(b":" in line or line.startswith((b" ", b"\t")) for line in lines):
        raise ArchiveError("a header line has no name")
    headers = _parse_headers(raw_headers)
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing header {missing[0]}")
    block = body.removesuffix(BLANK_LINE)
    content_length = headers["content-length"]
    if not body.endswith(BLANK_LINE) or content_length.lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError("the frame does not hold one record of the declared length")

    record = Record(headers, {}, block)
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        record = Record(headers, _parse_headers(raw_http_headers), payload)
    _verify_digest(headers.get("warc-block-digest"), block)
    if (
        headers["warc-type"] != "revisit"
        and "transfer-encoding" not in record.http_headers
    ):
        _verify_digest(headers.get("warc-payload-digest"), record.payload)
    return record


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_digest(digest_header: str | None, data: bytes) -> None:
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, data).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise ArchiveError("a digest does not match")
