"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the hyperplane go to both
children. The trees are built in parallel over a few passes. Each pass computes the centroid of every
oversized cell and splits the cell several levels deep around it. Vectors are then compared exactly
within leaves, and each pair is counted only in the first leaf it shares.

Each cell has a target recall: the probability of finding a pair exactly at the threshold. The cell's
spread and size determine how many trees it needs and the target recall passed on to its child cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from tallywatch.functions.frames import union_by_name
from tallywatch.llm.arrays import GOLDEN_RATIO_64, expand_lengths, mix64
from tallywatch.llm.frames import steps
from tallywatch.llm.linking import (
    TILE_COLUMNS,
    replicate_to_tiles,
    find_component_roots,
    label_components,
    split_tile,
    with_cluster_id,
)
from tallywatch.llm.tasks import Batches, Columns, map_groups, map_partitions
from tallywatch.llm.tight_cells import assign_cliques, assign_blocks, classify_zone
from tallywatch.sources.scratch import Materializer, materialize_and_count, materialize

LEVELS_PER_PASS = 6
ROUTED_COMPONENTS = 1 << 16
MATCHED_LEAVES = 1 << 12
ANGLE_STEPS = 16
MARGIN_BISECTIONS = 12


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and tree parameters for the random-projection forest.

    Vectors within ``spill`` times the link distance of a hyperplane go to both children. With the
    defaults, a split separates 6% of well-spread pairs exactly at the threshold, but 13% when the mean
    cosine is 0.8. ``n_trees`` and ``spill`` are therefore minimums, raised until such a pair is found
    with probability ``recall``, which must be below 1. Closer pairs are separated far less often.
    """

    threshold: float = 0.93
    n_trees: int = 12
    leaf_size: int = 512
    spill: float = 0.27
    seed: int = 0
    recall: float = 0.99

    @property
    def link_distance(self) -> float:
        """Maximum Euclidean distance between two unit vectors that meet the threshold."""
        return sqrt(2 - 2 * self.threshold)


def cluster_embeddings(
    embeddings: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) of equal label and dimension by cosine similarity.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of matching rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that id is its own).

    Pairs below the threshold never match. A row has no matches if its label is null, or its vector is
    null, empty, zero, or contains null or non-finite values. Duplicate rows match each other.
    ``component_id`` is null only if every id in the component is null.
    """
    input_df = embeddings.select("vec_id", "label", "embedding")
    with steps(input_df.sparkSession) as store:
        points = store(
            input_df.filter("label IS NOT NULL")
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
            .withColumns(
                {
                    "norm": F.sqrt(_dot("embedding", "embedding")),
                    "node": monotonically_increasing_id(),
                }
            )
            .filter((col("norm") > 0) & (col("norm") < inf))
        )
        edges = _build_similarity_edges(points, forest, store)
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clusters = with_cluster_id(
            points, label_components(edges.filter("node != other"), store), store
        )
        n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
        assignments = clusters.join(degrees, "node", "left").select(
            "label", "embedding", "class_id", n_links
        )
        component_id = coalesce("class_id", "vec_id")
        return materialize(
            input_df.join(
                store(assignments.filter("n_links > 0")), ["label", "embedding"], "left"
            ).select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _build_similarity_edges(
    points: DataFrame, forest: ForestConfig, store: Materializer
) -> DataFrame:
    """Return (``node``, ``other``) edges whose ``n_links`` sum to each node's link count."""
    small_cells, tight_cells = _assign_leaves(points, forest, store)
    cliques = assign_cliques(tight_cells, store)
    single_block_leaves = small_cells.withColumns(
        {"block": lit(0), "n_partners": lit(1)}
    )
    leaves = union_by_name(
        [
            single_block_leaves,
            assign_blocks(tight_cells, cliques, forest.leaf_size, store),
        ]
    )
    points = points.join(cliques, "node", "left").withColumn(
        "clique", coalesce("clique", "node")
    )
    return union_by_name(
        [
            store(_compare_within_leaves(leaves, points, forest)),
            cliques.withColumnRenamed("clique", "other"),
        ]
    )


def _assign_leaves(
    points: DataFrame, forest: ForestConfig, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the (``node``, ``cell``) assignments for small cells and, with a ``zone``, for tight cells."""
    root_cell = xxhash64(lit(forest.seed), "label", size("embedding"))
    cosine = try_divide(_dot("embedding", "centre"), col("norm") * col("centre_norm"))
    members = points.select(
        "node", root_cell.alias("cell"), lit(forest.recall).alias("recall")
    )
    least_trees = forest.n_trees
    small_cells = []
    tight_cells = []
    while True:
        cell_sizes = store(members.groupBy("cell").agg(count("*").alias("size")))
        small_cells.append(
            members.join(
                cell_sizes.filter(col("size") <= forest.leaf_size), "cell", "left_semi"
            )
        )
        oversized = members.join(
            cell_sizes.filter(col("size") > forest.leaf_size), "cell", "left_semi"
        )
        oversized = oversized.join(
            points.select("node", "embedding", "norm", "copies"), "node"
        )
        centroids, n_wide = materialize_and_count(
            store, _compute_centres(oversized, forest), col("is_wide")
        )
        tight_cells.append(
            oversized.join(centroids.filter("NOT is_wide"), "cell").withColumn(
                "cosine", cosine
            )
        )
        if not n_wide:
            zone = classify_zone(col("cosine"), forest.threshold).alias("zone")
            return union_by_name(small_cells).drop("recall"), store(
                union_by_name(tight_cells).select(
                    "node", "copies", "cell", "size", zone
                )
            )
        wide_cells = oversized.join(centroids.filter("is_wide"), "cell")
        routed = map_partitions(
            wide_cells,
            _route_vectors,
            "node long, cell long, recall double",
            least_trees,
            forest,
        )
        members, least_trees = store(routed), 1


def _compute_centres(crowded: DataFrame, forest: ForestConfig) -> DataFrame:
    """Compute each cell's ``centre``, whether it ``is_wide`` enough to split, and by how many ``levels``.

    A cell whose spread is within the link distance is not split, since any hyperplane would separate
    matching vectors.
    """
    coordinates = crowded.select(
        "cell", "norm", posexplode("embedding").alias("axis", "x")
    )
    mean = avg(col("x") / col("norm")).alias("mean")
    cells = (
        coordinates.groupBy("cell", "axis")
        .agg(mean, count("*").alias("size"))
        .groupBy("cell", "size")
        .agg(
            sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"),
            F.sqrt(F.sum(col("mean") ** 2)).alias("centre_norm"),
        )
    )
    levels = least(ceil(log2(col("size") / forest.leaf_size)) + 1, lit(LEVELS_PER_PASS))
    is_wide = 1 - col("centre_norm") ** 2 > max(forest.link_distance**2, 1e-9)
    return cells.withColumns({"is_wide": is_wide, "levels": levels})


def _compare_within_leaves(
    leaves: DataFrame, points: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Compare vectors from different cliques within each leaf, two blocks at a time."""
    leaf = struct(col("cell").alias("bucket"), "block", "n_partners")
    leaf_members = (
        leaves.groupBy("node")
        .agg(collect_list(leaf).alias("leaves"))
        .join(points, "node")
        .select(
            "node", "embedding", "norm", "copies", "clique", "leaves", inline("leaves")
        )
        .withColumn(
            "earlier",
            F.filter("leaves.bucket", lambda leaf_id: leaf_id < col("bucket")),
        )
    )
    tiles = replicate_to_tiles(leaf_members, col("n_partners")).drop(
        "leaves", "n_partners"
    )
    return map_groups(
        tiles,
        TILE_COLUMNS,
        _compare_tile,
        "node long, other long, n_links long",
        forest.threshold,
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _separation_probability(
    distances: np.ndarray, margins: np.ndarray | float, forest: ForestConfig
) -> np.ndarray:
    """Return the probability that a split separates the farthest matching pair at each centroid distance.

    The hyperplane must pass between the two vectors, with a normal long enough to project both outside
    the margin.
    """
    half_angles = np.arcsin(np.clip(forest.link_distance / 2 / distances, 1e-9, 1))
    angles = np.outer(half_angles, (np.arange(ANGLE_STEPS) + 0.5) / ANGLE_STEPS)
    min_normal_lengths = (margins / distances)[:, None] / np.sin(angles)
    return 2 / pi * half_angles * np.exp(-(min_normal_lengths**2) / 2).mean(axis=1)


def _spill_margins(
    distances: np.ndarray, parting: np.ndarray, forest: ForestConfig
) -> np.ndarray:
    """Find each vector's spill margin by bisection.

    Margins widen near the centroid, where the separation probability would otherwise exceed ``parting``.
    """
    distances = np.maximum(distances, 1e-9)
    low = np.zeros(len(distances))
    high = np.full(len(distances), 4 * forest.link_distance)
    for _ in range(MARGIN_BISECTIONS):
        mid = (low + high) / 2
        is_sufficient = _separation_probability(distances, mid, forest) <= parting
        low = np.where(is_sufficient, low, mid)
        high = np.where(is_sufficient, mid, high)
    return np.maximum(high, forest.spill * forest.link_distance)


def _plan_splits(
    batch: pa.RecordBatch, least_trees: int, forest: ForestConfig
) -> pa.RecordBatch:
    """Add ``parting`` (separation probability per split), ``n_trees`` and ``owed`` (child cells' target recall).

    The remaining depth is a conservative estimate. An error costs extra work but loses no matches: a
    cell that is larger or narrower than planned keeps its target recall and builds more trees of its own.
    """
    spread = np.sqrt(1 - batch["centre_norm"].to_numpy() ** 2)
    margin = forest.spill * forest.link_distance
    separation_prob = np.maximum(_separation_probability(spread, margin, forest), 1e-9)
    # The logistic function approximates the normal CDF of the projections.
    log_shrinkage = np.log1p(np.exp(-1.7 * margin / spread))
    depth = (
        np.log(batch["size"].to_numpy() / forest.leaf_size)
        / log_shrinkage
        * (1 + 1 / LEVELS_PER_PASS)
        + 2
    )
    log_miss_prob = np.log1p(-batch["recall"].to_numpy())
    n_trees = np.maximum(
        np.ceil(log_miss_prob / np.log1p(-((1 - separation_prob) ** depth))),
        least_trees,
    ).astype(np.int64)
    child_recall = (
        -np.expm1(log_miss_prob / n_trees)
        / (1 - separation_prob) ** batch["levels"].to_numpy()
    )
    for name, values in {
        "parting": separation_prob,
        "n_trees": n_trees,
        "owed": child_recall,
    }.items():
        batch = batch.append_column(name, pa.array(values))
    return batch


def _route_vectors(
    batches: Batches, least_trees: int, forest: ForestConfig
) -> Iterator[Columns]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            planned = _plan_splits(batch.filter(dims == dim), least_trees, forest)
            tree_ratio = max(planned["n_trees"].to_numpy().max() / forest.n_trees, 1)
            chunk_size = max(int(ROUTED_COMPONENTS / dim / tree_ratio), 1)
            for start in range(0, len(planned), chunk_size):
                yield from _descend_trees(planned.slice(start, chunk_size), forest)


def _descend_trees(batch: pa.RecordBatch, forest: ForestConfig) -> Iterator[Columns]:
    """Route vectors to descendant cells. Each cell's id seeds its hyperplane, so trees need not be stored."""
    centred = _to_matrix(batch["embedding"]) / batch["norm"].to_numpy()[
        :, None
    ] - _to_matrix(batch["centre"])
    margins = _spill_margins(
        np.linalg.norm(centred, axis=1), batch["parting"].to_numpy(), forest
    )
    nodes = batch["node"].to_numpy()
    child_recall = batch["owed"].to_numpy()
    axis_salts = np.arange(1, centred.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    rows, tree_ids = expand_lengths(batch["n_trees"].to_numpy())
    cells = mix64(
        batch["cell"].to_numpy()[rows].view(np.uint64) + tree_ids.view(np.uint64)
    )
    for level in range(1, LEVELS_PER_PASS + 1):
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        normals = mix64(unique_cells[:, None] + axis_salts).view(np.int64) * (
            sqrt(3) / 2**63
        )
        projections = np.einsum("ij,ij->i", centred[rows], normals[inverse])
        below = projections < margins[rows]
        above = projections >= -margins[rows]
        rows = np.r_[rows[below], rows[above]]
        cells = mix64(np.r_[cells[below] + 1, cells[above] + 2])
        is_last_level = batch["levels"].to_numpy()[rows] == level
        yield nodes[rows[is_last_level]], cells[is_last_level].view(
            np.int64
        ), child_recall[rows[is_last_level]]
        rows = rows[~is_last_level]
        cells = cells[~is_last_level]


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[tuple]:
    """Return each matched node with its component root and link count, both local to the tile."""
    left, right, is_match = split_tile(tile)
    vectors = _to_matrix(tile["embedding"])
    norms = tile["norm"].to_numpy()
    cliques = tile["clique"].to_numpy()
    is_match &= cliques[left, None] != cliques[right]
    is_match &= (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    left_matched = is_match.any(axis=1)
    right_matched = is_match.any(axis=0)
    left = left[left_matched]
    right = right[right_matched]
    rows, columns = np.nonzero(
        is_match[np.ix_(left_matched, right_matched)]
        & ~_shares_earlier_leaf(tile["earlier"], left, right)
    )
    src = np.r_[left[rows], right[columns]]
    dst = np.r_[right[columns], left[rows]]

    roots = find_component_roots(len(tile), src, dst)
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst]).astype(np.int64)
    nodes = tile["node"].to_numpy()
    matched_rows = np.flatnonzero(n_links)
    return zip(
        nodes[matched_rows].tolist(),
        nodes[roots[matched_rows]].tolist(),
        n_links[matched_rows].tolist(),
    )


def _shares_earlier_leaf(
    earlier_leaves: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether the leaf lists of each pair of distinct rows overlap, processing leaves in chunks."""
    rows, inverse = np.unique(np.r_[left, right], return_inverse=True)
    leaves = earlier_leaves.take(rows)
    _, columns, counts = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    parent_rows = leaves.value_parent_indices().to_numpy()[is_shared]
    columns = np.cumsum(counts > 1)[columns[is_shared]] - 1
    has_overlap = np.zeros((len(left), len(right)), bool)
    n_shared = np.count_nonzero(counts > 1)
    for start in range(0, n_shared, MATCHED_LEAVES):
        in_chunk = (columns >= start) & (columns < start + MATCHED_LEAVES)
        membership = np.zeros(
            (len(rows), min(MATCHED_LEAVES, n_shared - start)), np.float32
        )
        membership[parent_rows[in_chunk], columns[in_chunk] - start] = 1
        has_overlap |= (
            membership[inverse[: len(left)]] @ membership[inverse[len(left) :]].T > 0
        )
    return has_overlap
