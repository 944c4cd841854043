"""Detect benchmark contamination in documents with the Wu-Manber multi-pattern search.

The search runs over words rather than characters. It hashes the last block of words in a candidate
match, and a shift table gives the number of positions that can be skipped. Where the shift is zero,
the block's hash bucket lists the candidate patterns, which are verified byte by byte against the text.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    size,
    sort_array,
    struct,
)

from tallywatch.functions.frames import union_by_name
from tallywatch.llm.arrays import GOLDEN_RATIO_64, expand_lengths, lists
from tallywatch.llm.frames import with_row_key, with_running_totals, steps, utf8_bytes
from tallywatch.llm.tasks import Columns, make_text_udf
from tallywatch.llm.words import Words
from tallywatch.sources.scratch import Materializer, materialize

WINDOW_WORDS = 10
PART_BYTES = 4 << 20
BLOCK_WORDS = 3
LANE_WORDS = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, and the sorted ``hit_words`` and ``item_ids`` for each document.

    A word is a hit if it is part of an n-gram of ``window`` words that also occurs in a ``benchmark``
    item (``item_id``, ``text``); a shorter item must match in full. Word positions are zero-based and
    ids are returned as strings. Null and empty texts have no words. Rows with the same id count as one
    item; an item with a null id still produces hits but is omitted from ``item_ids``.

    The benchmark is broadcast in parts of about ``part_bytes``. With one part the documents are
    read once and never shuffled; each additional part costs another scan.
    """
    return _match_benchmark(documents, benchmark, window, part_bytes).select(
        "row.doc_id", "found.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` reports no hits."""
    results = _match_benchmark(documents, benchmark, window, part_bytes)
    return results.filter(size("found.hit_words") == 0).select("row.*")


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    spark = documents.sparkSession
    keyed_docs = with_row_key(documents, utf8_bytes())

    def build_match_column(part: DataFrame) -> Column:
        patterns = spark.sparkContext.broadcast(
            BenchmarkPatterns(part.collect(), window)
        )
        schema = "n_words long, hit_words array<int>, item_ids array<string>"
        return make_text_udf(spark, _search, schema, patterns)(
            utf8_bytes("row.text")
        ).alias("found")

    with steps(spark) as materializer:
        first_part, *other_parts = _split_benchmark(benchmark, part_bytes, materializer)
        results = keyed_docs.select("key", "row", build_match_column(first_part))
        if not other_parts:
            return results
        other_results = union_by_name(
            materializer(keyed_docs.select("key", build_match_column(part)))
            for part in other_parts
        )
        array_fields = ("hit_words", "item_ids")
        aggregations = [
            flatten(collect_set(f"found.{name}")).alias(name) for name in array_fields
        ]
        other_hits = materialize(
            other_results.filter(size("found.hit_words") > 0)
            .groupBy("key")
            .agg(*aggregations)
        )
    merged_columns = [
        sort_array(array_union(f"found.{name}", coalesce(name, array()))).alias(name)
        for name in array_fields
    ]
    return results.join(other_hits, "key", "left").select(
        "row", struct("found.n_words", *merged_columns).alias("found")
    )


def _split_benchmark(
    benchmark: DataFrame, part_bytes: int, materializer: Materializer
) -> list[DataFrame]:
    """Split the benchmark into parts that exceed ``part_bytes`` by less than one item."""
    items = benchmark.select(col("item_id").cast("string"), utf8_bytes().alias("data"))
    items = items.withColumn("size", F.length("data")).filter("size > 0")
    if (items.agg(F.sum("size")).first()[0] or 0) <= part_bytes:
        return [items]
    with_offsets = with_running_totals(items, ["item_id", "data"], "size", materializer)
    with_offsets = materializer(
        with_offsets.withColumn("part", floor(col("before") / part_bytes))
    )
    return [
        with_offsets.filter(col("part") == part)
        for (part,) in with_offsets.select("part").distinct().collect()
    ]


def _search(texts: pa.Array, patterns: Broadcast) -> Columns:
    return patterns.value.search(Words(texts))


class BenchmarkPatterns:
    """Search index over the word n-grams of a set of benchmark items.

    Each pattern length has its own matcher, because a matcher's shortest pattern limits its shifts.
    """

    def __init__(self, items: Sequence, window: int) -> None:
        words = Words(pa.array([item.data for item in items], pa.binary()))
        first_words, lengths, _ = words.windows(window)
        starts = words.starts[first_words]
        ends = words.starts[first_words + lengths]
        ngrams_by_length: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        for item_index, length, start, end in zip(
            words.text_of(first_words), lengths.tolist(), starts, ends
        ):
            item_ids = ngrams_by_length[length].setdefault(words.letters[start:end], [])
            if items[item_index].item_id is not None:
                item_ids.append(items[item_index].item_id)
        self._searches = [
            WuManber(ngrams, length) for length, ngrams in ngrams_by_length.items()
        ]

    def search(self, words: Words) -> Columns:
        """Return the word count, matched word positions and matched item ids for each text."""
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        item_ids: list[set[str]] = [set() for _ in words.bounds[1:]]
        for matcher in self._searches:
            first_words, pattern_ids = matcher.occurrences(words, hashes)
            for offset in range(matcher.length):
                is_hit[first_words + offset] = True
            for text_id, pattern_id in set(
                zip(words.text_of(first_words).tolist(), pattern_ids.tolist())
            ):
                item_ids[text_id].update(matcher.item_ids[pattern_id])
        hits = np.flatnonzero(is_hit)
        hit_words = lists(
            hits - words.bounds[words.text_of(hits)],
            np.searchsorted(hits, words.bounds),
        )
        return np.diff(words.bounds), hit_words, [sorted(ids) for ids in item_ids]


class WuManber:
    """Shift table and hash buckets for patterns of ``length`` words, encoded as in :attr:`Words.letters`."""

    def __init__(self, ngrams: Mapping[bytes, list[str]], length: int) -> None:
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self.patterns = list(ngrams)
        self.item_ids = list(ngrams.values())
        self._table_bits = len(ngrams).bit_length() + 5
        hashes = Words(pa.array(self.patterns, pa.binary())).hashes()
        last_words = np.arange(length - 1, len(hashes), length)

        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hashes, last_words - shift)] = shift
        buckets = self._buckets(hashes, last_words)
        self._by_bucket = np.argsort(buckets)
        self._sorted_buckets = buckets[self._by_bucket]

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the pattern index of every match within a single text."""
        last_words = np.concatenate([np.empty(0, int), *self._possible_ends(hashes)])
        last_words = last_words[
            last_words - words.bounds[words.text_of(last_words)] >= self.length - 1
        ]
        buckets = self._buckets(hashes, last_words)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._sorted_buckets, buckets, side)
            for side in ("left", "right")
        )
        candidates, offsets = expand_lengths(bucket_ends - bucket_starts)
        first_words = last_words[candidates] - self.length + 1
        pattern_ids = self._by_bucket[bucket_starts[candidates] + offsets]
        spans = zip(
            words.starts[first_words],
            words.starts[first_words + self.length],
            pattern_ids,
        )
        is_match = np.fromiter(
            (words.letters[start:end] == self.patterns[i] for start, end, i in spans),
            bool,
            len(first_words),
        )
        return first_words[is_match], pattern_ids[is_match]

    def _possible_ends(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Scan the words in vectorized lanes and yield the positions where the shift is zero."""
        cursors = np.arange(self.length - 1, len(hashes), LANE_WORDS)
        stops = np.minimum(cursors + LANE_WORDS, len(hashes))
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            yield cursors[shifts == 0]
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]

    def _slots(self, hashes: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        block_hashes = hashes[last_words]
        for offset in range(1, self._block):
            block_hashes = block_hashes * GOLDEN_RATIO_64 + hashes[last_words - offset]
        return (block_hashes >> (64 - self._table_bits)).view(np.int64)

    def _buckets(self, hashes: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        """Combine the last block's slot with the first word's hash, to keep buckets small for common suffixes."""
        return self._slots(hashes, last_words) << 32 | (
            hashes[last_words - self.length + 1] >> 32
        ).view(np.int64)
