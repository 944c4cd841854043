"""Tiling of large buckets and connected-component clustering, shared by text and embedding deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallywatch.graphs.components import component_labels
from tallywatch.llm.tasks import Batches, Columns, map_partitions
from tallywatch.sources.scratch import Materializer

TILE_COLUMNS = ("bucket", "low", "high")
_EDGE_DIRECTIONS = (("node", "other"), ("other", "node"))


def assign_block(n_blocks: Column) -> Column:
    """Hash each node uniformly to one of its bucket's blocks."""
    return pmod(xxhash64("node"), n_blocks)


def replicate_to_tiles(members: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with each of the first ``n_partners`` blocks."""
    replicated = members.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated.withColumns(tile_keys).drop("partner")


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair between them once."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    return left, right, (left[:, None] < right) | (low != high)


def label_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Label each node of the (``node``, ``other``) edges with a representative of its connected component."""
    directed_edges = [
        struct(col(src).alias("user_id"), col(dst).alias("receiver_id"))
        for src, dst in _EDGE_DIRECTIONS
    ]
    labels = component_labels(
        links.select(inline(array(*directed_edges))), store, _label_remaining_graph
    )
    return labels.select(col("user_id").alias("node"), "label")


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's connected component. Edges must be symmetric."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_component_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's component ``label``. Isolated nodes are labelled with their own id."""
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def with_cluster_id(
    nodes: DataFrame, labels: DataFrame, store: Materializer
) -> DataFrame:
    """Add ``class_id``, the component's minimum ``first_id``, and ``is_first``, which flags its representative."""
    labelled = store(nodes.select("node", "first_id").join(labels, "node"))
    min_member = F.min(struct(col("first_id").isNull(), "first_id", "node")).alias(
        "first"
    )
    representatives = labelled.join(
        store(labelled.groupBy("label").agg(min_member)), "label"
    ).select("node", "first")
    cluster_cols = {
        "class_id": coalesce("first.first_id", "first_id"),
        "is_first": coalesce("first.node", "node") == col("node"),
    }
    return (
        nodes.join(representatives, "node", "left")
        .withColumns(cluster_cols)
        .drop("first")
    )


def _label_remaining_graph(links: DataFrame) -> DataFrame:
    """Label the graph left after distributed contraction, which has been counted and fits in one partition."""
    return map_partitions(
        links.coalesce(1), _label_remaining_batches, "user_id long, label long"
    )


def _label_remaining_batches(batches: Batches) -> Iterator[Columns]:
    nodes, inverse = np.unique(
        np.stack(pa.Table.from_batches(batches).columns), return_inverse=True
    )
    yield nodes, nodes[find_component_roots(len(nodes), *inverse.reshape(2, -1))]
