"""Read and write a corpus as one stream of token ids in Simple-8b files, ordered by ``doc_id``.

File layout (little-endian): ``MAGIC``, a CRC-32 of the rest of the file, the byte length of each of the
``SECTIONS``, then the sections themselves. A Parquet manifest lists the files and their offsets in the
stream. It is written last, so a folder without a manifest is incomplete.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from tallywatch.llm import files, simple8b
from tallywatch.llm.arrays import binaries, lengths_to_offsets, lists, batch_ranges
from tallywatch.llm.frames import with_running_totals, steps, select_text_bytes
from tallywatch.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    resident,
    slice_batches,
)
from tallywatch.llm.word_cache import WordCache

MAGIC = b"S8B1"
SECTIONS = {
    "doc_ids": "<i8",
    "doc_lengths": "<i8",
    "offsets": "<i8",
    "words": "<u8",
    "escapes": "<u4",
    "doc_id_is_null": "?",
}
SUFFIX = ".s8b"
MANIFEST = "manifest"
IDS_PER_FILE = 1 << 24
DECODE_BATCH_IDS = 1 << 19
WORDS_PER_CALL = 512
CACHED_WORDS = 1_000_000


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write the ids to a new folder.

    Null document ids sort first and ties are broken by text hash. A null or empty text encodes to just
    ``end_id``. Each file holds whole documents totalling about ``file_ids`` tokens. ``by_word`` is several
    times faster, but is only correct for tokenizers that split on whitespace and discard it.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    folder = files.create_folder(spark, folder)
    sort_keys = [col("doc_id"), xxhash64("data")]
    sorted_df = (
        select_text_bytes(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "file string, n_documents long, n_tokens long"
    with steps(spark) as materializer:
        files_df = map_partitions(
            sorted_df,
            _write_files,
            schema,
            folder,
            definition,
            by_word,
            end_id,
            file_ids,
        )
        offsets_df = with_running_totals(
            materializer(files_df), ["file"], "n_tokens", materializer
        )
        manifest_df = offsets_df.select(
            *files_df.columns, "position", col("before").alias("start")
        )
        manifest_df.hint("rebalance").write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``as_bytes`` is set. A corrupt file fails the job.
    """
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    file_per_partition_df = manifest_df.repartitionById(
        max(1, manifest_df.count()), col("position").cast("int")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return map_partitions(
        file_per_partition_df,
        _read_files,
        schema,
        files.resolve_path(spark, folder),
        as_bytes,
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = WordCache(self._encode_words, CACHED_WORDS)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in strings
        ]
        return np.concatenate(ids), lengths_to_offsets([len(part) for part in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        ids, offsets = self._cache.ids(words.values.view(pa.large_binary()))
        return ids, offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            strings = [
                word.decode(errors="replace")
                for word in words[batch_start : batch_start + WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, np.uint32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(strings) + 1)
            )
            yield from (
                id_bytes[start:end] for start, end in pairwise(byte_offsets.tolist())
            )


_get_encoder = partial(resident, __name__, _Encoder)


def _write_files(
    batches: Batches,
    folder: str,
    definition: str,
    by_word: bool,
    end_id: int,
    file_ids: int,
) -> Iterator[Columns]:
    slices = slice_batches(batches)
    for file_index in count():
        doc_ids, doc_lengths, packed_parts, n_tokens = [], [], [], 0
        for batch in slices:
            encoder = _get_encoder(definition)
            ids, offsets = (encoder.by_word if by_word else encoder.whole)(
                batch["data"]
            )
            doc_ids += batch["doc_id"].to_pylist()
            doc_lengths.append(np.diff(offsets) + 1)
            packed_parts.append(simple8b.pack(np.insert(ids, offsets[1:], end_id)))
            if (n_tokens := n_tokens + len(ids) + len(batch)) >= file_ids:
                break
        if not packed_parts:
            return
        sections = {
            "doc_ids": [doc_id or 0 for doc_id in doc_ids],
            "doc_lengths": np.concatenate(doc_lengths),
            "doc_id_is_null": [doc_id is None for doc_id in doc_ids],
            **simple8b.concatenate(packed_parts)._asdict(),
        }
        with files.writing(
            folder, file_name := files.part_file_name(file_index, SUFFIX)
        ) as stream:
            stream.write(_serialize_sections(sections))
        yield [file_name], [len(doc_ids)], [n_tokens]


def _read_files(batches: Batches, folder: str, as_bytes: bool) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        sections = _read_sections(f"{folder}/{entry['file']}")
        doc_ids = pa.array(sections["doc_ids"], mask=sections["doc_id_is_null"])
        packed = simple8b.PackedIds(
            sections["offsets"].reshape(-1, 3), sections["words"], sections["escapes"]
        )
        doc_offsets = lengths_to_offsets(sections["doc_lengths"])
        for start, end in batch_ranges(doc_offsets, DECODE_BATCH_IDS):
            offsets = doc_offsets[start : end + 1]
            ids = (binaries if as_bytes else lists)(
                packed.unpack(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                offsets
            ), ids


def _serialize_sections(sections: dict) -> bytes:
    buffers = [
        np.asarray(sections[name], dtype).tobytes() for name, dtype in SECTIONS.items()
    ]
    body = b"".join([struct.pack(f"<{len(buffers)}q", *map(len, buffers)), *buffers])
    return MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def _read_sections(path: str) -> dict[str, np.ndarray]:
    with files.open_input_stream(path) as stream:
        header, body = stream.read(8), stream.readall()
    if header != MAGIC + struct.pack("<I", zlib.crc32(body)):
        raise ValueError(f"{path} is damaged or not a token file")
    offsets = 8 * len(SECTIONS) + lengths_to_offsets(
        np.frombuffer(body, "<i8", len(SECTIONS))
    )
    spans = zip(SECTIONS.items(), pairwise(offsets))
    return {
        name: np.frombuffer(memoryview(body)[start:end], dtype)
        for (name, dtype), (start, end) in spans
    }
