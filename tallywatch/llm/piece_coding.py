"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks."""

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, posexplode, size

from tallywatch.llm.arrays import lengths_to_offsets, lists
from tallywatch.llm.chunks import (
    CHUNK_CHARS,
    DOCUMENT_SCHEMA,
    explode_copies,
    collect_chunks,
    split_documents,
)
from tallywatch.llm.lattice import Lattice, best_states
from tallywatch.llm.pieces import BYTE, CONTROL, SPACE, UNKNOWN, load_model
from tallywatch.llm.tasks import Columns, map_texts, resident, make_text_udf

# The surface forms SentencePiece decodes control pieces and the unknown piece to.
SPECIAL_SURFACES = {CONTROL: "", UNKNOWN: " ⁇ "}

_get_lattice = partial(resident, __name__, Lattice)


def encode_documents(
    documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode documents with a BPE or unigram model into ``doc_id``, ``n_tokens``, ``ids`` and ``round_trips``.

    Documents longer than ``chunk_chars`` are split at arbitrary character positions. Each chunk yields a
    transfer matrix between boundary states, a scan over those matrices alone selects the states on the
    best path, and each chunk is then backtraced independently. Chunk size does not affect the ids, except
    for ties between unigram paths. Null and empty texts produce no ids. ``round_trips`` is true if the
    decoded text has the same checksum as the original.
    """
    spark = documents.sparkSession
    definition = Path(model_file).read_bytes()
    short_docs, chunks = split_documents(documents, definition, chunk_chars)
    matrices = map_texts(
        chunks,
        _transfer_matrices,
        "key binary, index int, matrix array<array<double>>",
        definition,
    )
    scan_udf = make_text_udf(
        spark, _scan_matrices, "states array<struct<entry int, exit int>>"
    )
    states = collect_chunks(matrices, col("matrix")).select(
        "key", posexplode(scan_udf("values")["states"]).alias("index", "states")
    )
    schema = f"key binary, index int, document {DOCUMENT_SCHEMA}, copies long, ids array<int>"
    encoded_chunks = map_texts(
        chunks.join(states, ["key", "index"], "left"), _backtrace, schema, definition
    )
    checksum_udf = make_text_udf(spark, _decoded_checksums, "crc32 long", definition)
    long_docs = collect_chunks(
        encoded_chunks, col("ids"), "document", "copies"
    ).withColumn("ids", flatten("values"))
    long_docs = explode_copies(
        long_docs.select(
            "document", "ids", checksum_udf("ids")["crc32"].alias("crc32"), "copies"
        )
    )
    short_docs = map_texts(
        short_docs,
        _encode_texts,
        f"document {DOCUMENT_SCHEMA}, ids array<int>, crc32 long",
        definition,
    )
    return long_docs.union(short_docs).select(
        "document.doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("crc32") == col("document.text_crc32")).alias("round_trips"),
    )


def decode_ids(spark: SparkSession, ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids. Null arrays and null ids decode to empty text, invalid UTF-8 to U+FFFD.

    This inverts the encoding except for the model's normalization, which treats "▁" as a space.
    """
    return make_text_udf(spark, _decode, "text string", Path(model_file).read_bytes())(
        ids
    )["text"]


def _encode_texts(batch: pa.RecordBatch, definition: bytes) -> Columns:
    """Encode and checksum in one call, since a second Python UDF would double the task's worker processes."""
    lattice = _get_lattice(definition)
    ids = lists(
        *lattice.encode(
            [lattice.model.normalize(data) for data in batch["data"].to_pylist()]
        )
    )
    return [batch["document"], ids, *_decoded_checksums(ids, definition)]


def _decoded_checksums(ids: pa.Array, definition: bytes) -> Columns:
    return [[zlib.crc32(text.encode()) for text in _decode(ids, definition)[0]]]


def _transfer_matrices(batch: pa.RecordBatch, definition: bytes) -> Columns:
    matrices = [
        _get_lattice(definition).transfer_matrix(*chunk).tolist()
        for chunk in _chunk_texts(batch)
    ]
    return batch["key"], batch["index"], matrices


def _scan_matrices(documents: pa.Array) -> Columns:
    return [
        [
            list(pairwise(best_states([np.array(matrix) for matrix in row.as_py()])))
            for row in documents
        ]
    ]


def _backtrace(batch: pa.RecordBatch, definition: bytes) -> Columns:
    chunks = zip(_chunk_texts(batch), batch["states"].to_pylist())
    ids = [
        _get_lattice(definition).backtrace(*chunk, states["entry"], states["exit"])
        for chunk, states in chunks
    ]
    passthrough_cols = batch.select(["key", "index", "document", "copies"]).columns
    return [
        *passthrough_cols,
        lists(
            np.concatenate(ids),
            lengths_to_offsets([len(chunk_ids) for chunk_ids in ids]),
        ),
    ]


def _chunk_texts(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
    texts, starts, stops = (
        batch[name].to_pylist() for name in ("data", "start", "stop")
    )
    return zip(map(bytes.decode, texts), starts, stops)


def _decode(ids: pa.Array, definition: bytes) -> Columns:
    surfaces = _piece_surfaces(definition).take(ids.flatten()).fill_null(b"")
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    raw_texts = pc.binary_join(lists(surfaces, offsets), b"").to_pylist()
    dummy_prefix = (
        SPACE if load_model(definition).normalize(b"a").startswith(SPACE) else ""
    )
    return [
        [
            data.decode(errors="replace").removeprefix(dummy_prefix).replace(SPACE, " ")
            for data in raw_texts
        ]
    ]


@lru_cache(maxsize=1)
def _piece_surfaces(definition: bytes) -> pa.Array:
    model = load_model(definition)
    return pa.array(
        (
            bytes([int(piece[1:-1], 16)])
            if kind == BYTE
            else SPECIAL_SURFACES.get(kind, piece).encode()
        )
        for piece, kind in zip(model.pieces, model.kinds)
    )
