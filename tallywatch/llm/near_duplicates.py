"""Near-duplicate document clustering using DartMinHash LSH and exact verification.

Two texts match if they share an LSH band and the Jaccard similarity of their word shingles, weighted
by frequency, meets the threshold. Clusters are the connected components of the resulting graph.

Exact duplicates are first collapsed into one node. Each node is then compared with its bucket leaders
(the minimum node in each bucket), which connects even a very large cluster in linear time. Finally, all
pairs in a bucket that are still in different clusters are checked tile by tile, so buckets need no size cap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallywatch.llm.arrays import binaries, expand_lengths, flatten_binary
from tallywatch.llm.darts import bag_signatures, sort_bags
from tallywatch.llm.frames import (
    digest,
    with_row_key,
    row_key,
    steps,
    select_text_bytes,
    utf8_bytes,
)
from tallywatch.llm.linking import (
    TILE_COLUMNS,
    assign_block,
    replicate_to_tiles,
    label_components,
    split_tile,
    with_cluster_id,
    with_component_label,
)
from tallywatch.llm.tasks import Columns, map_groups, make_text_udf
from tallywatch.llm.words import Words
from tallywatch.sources.scratch import Materializer, materialize_and_count, materialize

LEADERS_TRIED = 2
BLOCK_SHINGLES = 1 << 21
SCREEN_DEVIATIONS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 17,000 at a similarity of exactly 0.8 and 1
    in 4 million at 0.85. A task compares two blocks of at most about ``block_rows`` texts at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_rows: int = 256

    @property
    def size(self) -> int:
        """Number of hash values in a signature, each truncated to one byte."""
        return self.bands * self.band_size


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's minimum id as ``class_id``, and ``kept`` if the two are equal.

    A text with fewer words than a shingle is treated as one shingle. A text with no words, including
    null, matches only identical texts. ``class_id`` is null only if every id in the cluster is null.
    """
    with steps(documents.sparkSession) as store:
        signatures, nodes = _cluster_texts(documents, similarity, store)
        clusters = signatures.join(store(nodes.select("digest", "class_id")), "digest")
        is_representative = col("doc_id").eqNullSafe(col("class_id"))
        return materialize(
            clusters.select("doc_id", "class_id", is_representative.alias("kept"))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster, choosing the minimum id."""
    with steps(documents.sparkSession) as store:
        _, nodes = _cluster_texts(documents, similarity, store)
        representative_keys = materialize(nodes.filter("is_first").select("key"))
    representatives = with_row_key(documents, digest(utf8_bytes())).join(
        representative_keys, "key", "left_semi"
    )
    return representatives.dropDuplicates(["key"]).select("row.*")


def _cluster_texts(
    documents: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``digest``, and each distinct text with its cluster and its first row's ``key``."""
    spark = documents.sparkSession
    texts = select_text_bytes(documents).withColumn("digest", digest(col("data")))
    signature_udf = make_text_udf(
        spark, _sign, "size long, signature binary", similarity
    )
    signatures = store(
        texts.withColumn("signed", signature_udf("data")).select(
            "doc_id", "digest", "signed.*"
        )
    )
    nodes = signatures.groupBy("digest", "size", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    id_cols = {"node": monotonically_increasing_id(), "key": row_key(col("digest"))}
    nodes = store(nodes.withColumns(id_cols).withColumnRenamed("doc_id", "first_id"))

    members = _bucket_members(nodes, similarity, store)
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    candidates = texts.select(row_key(col("digest")).alias("key"), "data").join(
        candidate_keys.hint("shuffle_hash"), "key"
    )
    bag = make_text_udf(spark, _bags, "bag binary", similarity)("data")["bag"]
    bags = store(candidates.dropDuplicates(["key"]).select("node", bag.alias("bag")))

    labels = label_components(
        _verify_candidates(_leader_candidate_pairs(members), bags, similarity), store
    )
    members = store(with_component_label(members, labels))
    candidate_pairs = _remaining_candidate_pairs(members, nodes, similarity, store)
    cross_cluster_edges, n_edges = materialize_and_count(
        store, _verify_candidates(candidate_pairs, bags, similarity)
    )
    if n_edges:
        merged_labels = label_components(cross_cluster_edges, store).toDF(
            "label", "merged"
        )
        relabelled = (
            members.select("node", "label")
            .distinct()
            .join(merged_labels, "label", "left")
        )
        labels = relabelled.select("node", coalesce("merged", "label").alias("label"))
    return signatures, with_cluster_id(nodes, labels, store)


def _n_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES)


def _bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Assign nodes to LSH buckets and drop singleton buckets. ``load`` is the block capacity a node uses."""
    band_bytes = substring(
        "signature", col("band") * similarity.band_size + 1, similarity.band_size
    )
    load = greatest("size", lit(BLOCK_SHINGLES // similarity.block_rows))
    banded = (
        nodes.filter("size > 0")
        .withColumn("band", explode(sequence(lit(0), lit(similarity.bands - 1))))
        .select(
            "node",
            "band",
            xxhash64("band", band_bytes).alias("bucket"),
            load.alias("load"),
        )
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        count("*").alias("n_members"),
        _n_blocks(F.sum("load")).alias("n_blocks"),
    )
    return store(
        banded.join(store(buckets.filter("n_members > 1")).drop("n_members"), "bucket")
    )


def _leader_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the most frequent leaders of its buckets."""
    tile = F.min(xxhash64("bucket", assign_block(col("n_blocks")))).alias("tile")
    leader_counts = (
        members.filter("node != leader")
        .groupBy("node", "leader")
        .agg(count("*").alias("shared"), tile)
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("shared"), "leader")
    )
    pair_rows = array(
        struct("node", array("leader").alias("partners")),
        struct(
            col("leader").alias("node"), array().cast("array<long>").alias("partners")
        ),
    )
    top_leaders = leader_counts.withColumn("rank", rank).filter(
        col("rank") <= LEADERS_TRIED
    )
    return (
        top_leaders.select("tile", inline(pair_rows))
        .distinct()
        .withColumn("label", col("node"))
    )


def _remaining_candidate_pairs(
    members: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Generate and prefilter the pairs in each bucket that have different component labels.

    A bucket's largest cluster gets dedicated blocks, which are never compared with each other.
    """
    cluster_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        max_by("label", "load").alias("largest"),
        _n_blocks(F.max("load")).alias("n_inner"),
        _n_blocks(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    in_largest_cluster = col("label") == col("largest")
    block_members = (
        members.join(store(bucket_stats.filter(n_outer > 0)), "bucket")
        .join(nodes.select("node", "size", "signature"), "node")
        .withColumn(
            "block",
            when(in_largest_cluster, n_outer + assign_block(n_inner)).otherwise(
                assign_block(n_outer)
            ),
        )
    )
    tiles = replicate_to_tiles(
        block_members, when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner)
    )
    tiles = tiles.select(
        *TILE_COLUMNS,
        xxhash64(*TILE_COLUMNS).alias("tile"),
        "block",
        "band",
        "node",
        "label",
        "size",
        "signature"
    )
    return map_groups(
        tiles,
        TILE_COLUMNS,
        _filter_tile_candidates,
        "tile long, node long, label long, partners array<long>",
        similarity,
    )


def _verify_candidates(
    candidate_pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs and return the resulting edges between component labels.

    ``candidate_pairs`` has one row per node and ``tile``, listing the ``partners`` to compare it with.
    """
    return map_groups(
        candidate_pairs.join(bags, "node"),
        ["tile"],
        _verify_tile,
        "node long, other long",
        similarity.threshold,
    )


def _sign(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = Words(texts).shingles(similarity.shingle_words)
    signatures = bag_signatures(shingles, offsets, similarity.size).astype(np.uint8)
    return np.diff(offsets), binaries(
        signatures.ravel(), np.arange(len(offsets)) * similarity.size
    )


def _bags(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    """Build sorted shingle bags with repeats numbered, so that set intersection gives the weighted overlap."""
    shingles, offsets = Words(texts).shingles(similarity.shingle_words)
    shingles, run_starts = sort_bags(shingles, offsets)
    _, occurrence_indices = expand_lengths(np.diff(run_starts, append=len(shingles)))
    return [binaries((shingles >> 1) + occurrence_indices.view(np.uint64), offsets)]


def _filter_tile_candidates(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Filter pairs by size ratio and signature agreement, emitting each only in its first shared band."""
    left, right, is_candidate = split_tile(tile)
    labels = tile["label"].to_numpy()
    sizes = tile["size"].to_numpy()
    threshold = similarity.threshold
    is_candidate &= labels[left, None] != labels[right]
    is_candidate &= (
        np.minimum.outer(sizes[left], sizes[right])
        / np.maximum.outer(sizes[left], sizes[right])
        >= threshold
    )
    rows, columns = np.nonzero(is_candidate)
    rows, columns = left[rows], right[columns]

    signatures = flatten_binary(tile["signature"])[0].reshape(-1, similarity.size)
    hash_matches = signatures[rows] == signatures[columns]
    min_matches = threshold * similarity.size - SCREEN_DEVIATIONS * sqrt(
        threshold * (1 - threshold) * similarity.size
    )
    pair_indices = np.flatnonzero(
        hash_matches.sum(axis=1, dtype=np.uint16) >= min_matches
    )
    shared_bands = (
        hash_matches[pair_indices]
        .reshape(-1, similarity.bands, similarity.band_size)
        .all(axis=2)
    )
    pair_indices = pair_indices[shared_bands.argmax(axis=1) == tile["band"][0].as_py()]

    nodes = tile["node"].to_numpy()
    rows = rows[pair_indices]
    columns = columns[pair_indices]
    for row in np.union1d(rows, columns):
        yield tile["tile"][0].as_py(), nodes[row], labels[row], nodes[
            columns[rows == row]
        ]


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[tuple]:
    """Verify pairs by exact Jaccard similarity, using union-find to skip those already connected in the tile."""
    nodes = tile["node"].to_pylist()
    bags = {
        node: np.frombuffer(bag, np.uint64)
        for node, bag in zip(nodes, tile["bag"].to_pylist())
    }
    labels = dict(zip(nodes, tile["label"].to_pylist()))
    parents = {label: label for label in labels.values()}

    def find_root(node: int) -> int:
        label = labels[node]
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    for node, partners in zip(nodes, tile["partners"].to_numpy(zero_copy_only=False)):
        for other in partners.tolist():
            if (
                find_root(node) != find_root(other)
                and _jaccard(bags[node], bags[other]) >= threshold
            ):
                parents[find_root(node)] = find_root(other)
                yield labels[node], labels[other]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return intersection_size / (len(left) + len(right) - intersection_size)
