"""Exact substring deduplication: remove every repeated passage in a corpus using merged suffix arrays.

The corpus is too large to index in one task, so it is partitioned by :mod:`anchors`, which co-locates all
occurrences of a passage. Spans with a unique anchor cannot repeat and are never shuffled; identical spans
are shuffled once, with a count. The rest are checked with the merged transforms of :mod:`bwt`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallywatch.functions.frames import repartition_by_keys
from tallywatch.llm import anchors, bwt
from tallywatch.llm.arrays import run_start_mask, flatten_binary, batch_ranges
from tallywatch.llm.frames import with_row_key, row_key, steps, utf8_bytes
from tallywatch.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    slice_batches,
    make_text_udf,
)
from tallywatch.sources.scratch import Materializer, materialize_and_count, materialize

MIN_BYTES = 200
MAX_MIN_BYTES = 1 << 16
SKEW_THRESHOLD_BYTES = 1 << 18
# Small enough for a merge to fit in the CPU cache.
MERGE_BATCH_BYTES = 60_000


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and the ``kept`` bytes outside them.

    A UTF-8 byte is repeated if it lies in a window of ``min_bytes`` that also occurs at any other position:
    in another row, a duplicate row, or the same text, including overlaps. Spans are maximal and sorted,
    with an exclusive ``end``. Null texts and texts under ``min_bytes`` have none. Skewed anchors with over
    ``crowded_bytes`` of distinct spans are repartitioned by longer anchors, which does not affect the result.
    """
    stripped = _strip_repeated_spans(
        documents, min_bytes, crowded_bytes, whole_characters=False
    )
    n_bytes = F.length(utf8_bytes("row.text")).cast("long")
    kept_bytes = coalesce("cut.kept", utf8_bytes("row.text"))
    return stripped.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "cut.spans", kept_bytes.alias("kept")
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` and drop documents that become empty.

    Characters partially covered by a span are also removed. Texts without repeats, including nulls, are unchanged.
    """
    stripped = _strip_repeated_spans(
        documents, min_bytes, crowded_bytes, whole_characters=True
    )
    row = col("row").withField(
        "text", coalesce(col("cut.kept").cast("string"), "row.text")
    )
    # A filter on the result would be pushed below the projection and evaluate the UDF twice per text.
    retained_rows = when(~col("cut.kept").eqNullSafe(lit(b"")), array(row))
    return stripped.select(inline(retained_rows))


def _strip_repeated_spans(
    documents: DataFrame, min_bytes: int, crowded_bytes: int, whole_characters: bool
) -> DataFrame:
    if not 0 < min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_MIN_BYTES}")
    spark = documents.sparkSession
    texts = documents.select(
        row_key(utf8_bytes()).alias("key"),
        utf8_bytes().alias("data"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {max(min_bytes // 3, 1), max(min_bytes * 7 // 8, 1), min_bytes}
    )
    with steps(spark) as store:
        spans = _find_repeated_spans(
            texts, min_bytes, anchor_lengths, crowded_bytes, store
        )
        spans = materialize(
            spans.groupBy("key").agg(collect_set(array("start", "end")).alias("spans"))
        )
    schema = "spans array<struct<start int, end int>>, kept binary"
    remove_spans_udf = make_text_udf(spark, _cut_spans, schema, whole_characters)
    affected_text = when(col("spans").isNotNull(), utf8_bytes("row.text")).otherwise(
        lit(b"")
    )
    joined = with_row_key(documents, utf8_bytes()).join(
        spans.hint("shuffle_hash"), "key", "left"
    )
    return joined.select("row", remove_spans_udf(affected_text, "spans").alias("cut"))


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    crowded_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Return possibly overlapping repeated spans by ``key``. Each input row's ``data`` counts ``copies`` times."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    candidates = _find_candidate_spans(texts, window, anchor_bytes, store)
    distinct_spans = candidates.groupBy("anchor", col("stretch").alias("key"), "data")
    distinct_spans = store(
        distinct_spans.agg(F.sum("copies").alias("copies")).withColumn(
            "size", F.length("data")
        )
    )
    anchor_sizes = distinct_spans.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors, n_skewed = materialize_and_count(
        store, anchor_sizes.filter(col("size") > crowded_bytes).select("anchor")
    )
    if n_skewed and remaining_lengths:
        skewed_spans = store(
            distinct_spans.join(skewed_anchors, "anchor", "left_semi").select(
                "key", "data", "copies"
            )
        )
        spans = _find_repeated_spans(
            skewed_spans, window, remaining_lengths, crowded_bytes, store
        )
        spans = spans.union(
            _find_spans_by_bwt_merge(
                distinct_spans.join(skewed_anchors, "anchor", "left_anti"), window
            )
        )
    else:
        spans = _find_spans_by_bwt_merge(distinct_spans, window)
    spans = store(spans).withColumnRenamed("key", "stretch")
    shifted_bounds = [
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return candidates.join(spans, "stretch").select("key", *shifted_bounds)


def _find_candidate_spans(
    texts: DataFrame, window: int, anchor_bytes: int, store: Materializer
) -> DataFrame:
    """Return the spans whose anchor occurs more than once, along with their bytes."""
    schema = "key binary, offset int, length int, anchor long, sightings long"
    anchored_spans = store(
        map_partitions(texts, _locate_anchored_spans, schema, window, anchor_bytes)
    )
    anchor_counts = anchored_spans.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    repeated_anchors = store(anchor_counts.filter("sightings > 1").select("anchor"))
    candidates = anchored_spans.join(
        repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
    ).groupBy("key")
    candidates = store(
        candidates.agg(
            sort_array(collect_set(struct("offset", "length", "anchor"))).alias(
                "wanted"
            )
        )
    )
    schema = (
        "key binary, copies long, offset int, anchor long, data binary, stretch binary"
    )
    return store(
        map_texts(
            texts.join(candidates.hint("shuffle_hash"), "key"),
            _extract_span_bytes,
            schema,
        )
    )


def _find_spans_by_bwt_merge(distinct_spans: DataFrame, window: int) -> DataFrame:
    by_anchor = repartition_by_keys(
        distinct_spans.select("anchor", "key", "data", "copies"), "anchor"
    ).sortWithinPartitions("anchor")
    return map_partitions(
        by_anchor, _merge_transforms, "key binary, start int, end int", window
    )


def _locate_anchored_spans(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        if blocks := list(
            anchors.find_anchored_spans(
                *flatten_binary(batch["data"]), window, anchor_bytes
            )
        ):
            spans = anchors.AnchoredSpans(*map(np.concatenate, zip(*blocks)))
            occurrences = spans.sightings * batch["copies"].to_numpy()[spans.text]
            yield batch["key"].take(
                spans.text
            ), spans.start, spans.length, spans.anchor, occurrences


def _extract_span_bytes(batch: pa.RecordBatch) -> Columns:
    """Extract the bytes of each candidate span, with a 128-bit content hash as its key."""
    texts = batch["data"].to_pylist()
    row_indices = batch["wanted"].value_parent_indices()
    offsets, lengths, anchor_hashes = batch["wanted"].flatten().flatten()
    spans = zip(
        *(column.to_numpy().tolist() for column in (row_indices, offsets, lengths))
    )
    span_bytes = [texts[row][offset : offset + length] for row, offset, length in spans]
    span_keys = list(map(xxhash.xxh3_128_digest, span_bytes))
    return (
        batch["key"].take(row_indices),
        batch["copies"].take(row_indices),
        offsets,
        anchor_hashes,
        span_bytes,
        span_keys,
    )


def _merge_transforms(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in _batch_by_anchor(batches):
        # Spans that share an anchor are similar, so spread them across shards to keep each sort fast.
        n_shards = MERGE_BATCH_BYTES // bwt.SHARD_SYMBOLS + 1
        batch = batch.take(np.argsort(np.arange(len(batch)) % n_shards, kind="stable"))
        copies = batch["copies"].to_numpy()
        span_indices, starts, ends = bwt.find_repeated_runs(
            *flatten_binary(batch["data"]), copies, window
        )
        yield batch["key"].take(span_indices), starts, ends


def _batch_by_anchor(batches: Batches) -> Batches:
    """Regroup anchor-sorted spans into batches of about ``MERGE_BATCH_BYTES``, keeping each anchor in one batch."""
    remainder = []
    for batch in slice_batches(batches):
        batch = pa.concat_batches([*remainder, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        for start, stop in batch_ranges(
            flatten_binary(batch["data"])[1][group_starts], MERGE_BATCH_BYTES
        ):
            yield batch[group_starts[start] : group_starts[stop]]
        remainder = [batch[group_starts[-1] :]]
    yield from remainder


def _cut_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Columns:
    """Return each text's merged spans and the bytes outside them. The bytes are null if there are no spans."""
    merged_spans = [[] for _ in range(len(texts))]
    kept_bytes = [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        intervals = spans[row].values.flatten().to_numpy().reshape(-1, 2)
        starts, ends = np.sort(intervals, axis=0).T
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        data = texts[row].as_py()
        parts = [
            data[start:stop] for start, stop in zip([0, *ends], [*starts, len(data)])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        merged_spans[row], kept_bytes[row] = list(zip(starts, ends)), b"".join(parts)
    return merged_spans, kept_bytes
