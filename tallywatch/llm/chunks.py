"""Split very large documents into chunks for parallel processing, and combine the per-chunk results."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    explode,
    first,
    length,
    lit,
    sequence,
    sort_array,
    struct,
)

from tallywatch.llm.frames import row_key, select_text_bytes
from tallywatch.llm.pieces import load_model
from tallywatch.llm.tasks import Columns, map_texts

CHUNK_CHARS = 1 << 14
DOCUMENT_SCHEMA = "struct<doc_id long, n_bytes long, text_crc32 long>"

Item = TypeVar("Item")


def split_documents(
    documents: DataFrame, definition: bytes, chunk_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the short documents unshuffled, and the long ones as chunks shuffled by ``key`` and ``index``.

    Both have ``data`` and a ``document`` struct of ``doc_id``, ``n_bytes`` and ``text_crc32``. A chunk's
    data is normalized. Characters ``start`` to ``stop`` belong to the chunk, with an overlap of the maximum
    piece length on each side. Chunks of duplicate rows are deduplicated and counted in ``copies``.
    """
    n_bytes = length("data")
    document = struct(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        crc32("data").alias("text_crc32"),
    )
    texts = select_text_bytes(documents).withColumn("document", document)
    long_docs = texts.filter(n_bytes > chunk_chars).select(
        row_key(col("data")).alias("key"), "document", "data"
    )
    schema = f"key binary, document {DOCUMENT_SCHEMA}, index int, data binary, start int, stop int"
    chunks = (
        map_texts(long_docs, _split_into_chunks, schema, definition, chunk_chars)
        .groupBy("key", "index")
        .agg(
            first(struct("document", "data", "start", "stop")).alias("chunk"),
            count("*").alias("copies"),
        )
    )
    short_docs = texts.filter(n_bytes <= chunk_chars).select("document", "data")
    return short_docs, chunks.select("key", "index", "chunk.*", "copies")


def collect_chunks(chunks: DataFrame, value: Column, *group_columns: str) -> DataFrame:
    """Group by ``key`` and ``group_columns``, collecting ``value`` into ``values`` in chunk order."""
    values = collect_list(struct("index", value.alias("value")))
    return chunks.groupBy("key", *group_columns).agg(
        sort_array(values)["value"].alias("values")
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")


def prefix_scan(
    items: Sequence[Item], combine: Callable[[Item, Item], Item]
) -> list[Item]:
    """Compute the inclusive prefix scan under an associative ``combine``, using an up-sweep and down-sweep."""
    if len(items) < 2:
        return list(items)
    pair_prefixes = prefix_scan(
        [combine(left, right) for left, right in zip(items[::2], items[1::2])], combine
    )
    prefixes = list(items)
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = [
        combine(prefix, item) for prefix, item in zip(pair_prefixes, items[2::2])
    ]
    return prefixes


def _split_into_chunks(
    batch: pa.RecordBatch, definition: bytes, chunk_chars: int
) -> Columns:
    model = load_model(definition)
    chunk_size = max(chunk_chars, model.longest)
    chunks = []
    for row_index, data in enumerate(batch["data"].to_pylist()):
        text = model.normalize(data)
        # Merge the remainder into the last chunk, so that no piece can span a whole chunk.
        bounds = [*range(0, max(len(text) - chunk_size, 0) + 1, chunk_size), len(text)]
        for chunk_index, (start, stop) in enumerate(pairwise(bounds)):
            overlap_start = max(start - model.longest, 0)
            chunks.append(
                (
                    row_index,
                    chunk_index,
                    text[overlap_start : stop + model.longest].encode(),
                    start - overlap_start,
                    stop - overlap_start,
                )
            )
    row_indices, *columns = zip(*chunks)
    return (
        batch["key"].take(list(row_indices)),
        batch["document"].take(list(row_indices)),
        *columns,
    )
