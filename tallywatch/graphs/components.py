"""Connected components by randomised contraction."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from tallywatch.graphs.links import CHECKPOINT_INTERVAL, assign_group_ids
from tallywatch.operators.skew import find_hot_keys, is_hot_key, salted_join
from tallywatch.sources.scratch import (
    Materializer,
    materialize_and_count,
    materialize,
    workspace,
)

SMALL_GRAPH_MAX_EDGES = 1_000_000


class _ContractionLevel(NamedTuple):
    """One contraction round: each node's degree (``contacts``) and the ``label`` it merges into."""

    nodes: DataFrame
    hubs: list[int]


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each user in a symmetric edge list to a component, identified by its smallest user id."""
    with workspace(edges.sparkSession) as checkpoint:
        return materialize(
            assign_group_ids(
                component_labels(edges, checkpoint), "component", checkpoint
            )
        )


def component_labels(
    edges: DataFrame,
    checkpoint: Materializer,
    label_small_graph: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Assign each user in a symmetric edge list a ``label``: an arbitrary representative of their component.

    Each round merges every node into the node with the smallest hash in its neighbourhood, shrinking the graph
    by a constant factor, so even a long chain takes O(log n) rounds. The final rounds are dominated by overhead,
    so ``label_small_graph``, if given, takes over once at most ``SMALL_GRAPH_MAX_EDGES`` edges remain.
    """
    levels: list[_ContractionLevel] = []
    edges, n_edges = checkpoint(edges), None
    while not levels or n_edges > (SMALL_GRAPH_MAX_EDGES if label_small_graph else 0):
        nodes, n_hubs = materialize_and_count(
            checkpoint, _label_nodes(edges, len(levels)), is_hot_key("contacts")
        )
        levels.append(
            _ContractionLevel(
                nodes, find_hot_keys(nodes, "user_id", "contacts") if n_hubs else []
            )
        )
        edges, n_edges = materialize_and_count(
            checkpoint, _contract_edges(edges, levels[-1])
        )
    if n_edges:
        levels.append(_ContractionLevel(label_small_graph(edges), []))
    return _resolve_labels(levels, checkpoint)


def _label_nodes(edges: DataFrame, seed: int) -> DataFrame:
    src_hash, dst_hash = (
        xxhash64(name, lit(seed)) for name in ("user_id", "receiver_id")
    )
    label = when(src_hash <= F.min(dst_hash), col("user_id")).otherwise(
        min_by("receiver_id", dst_hash)
    )
    return edges.groupBy("user_id").agg(
        count("*").alias("contacts"), label.alias("label")
    )


def _contract_edges(edges: DataFrame, level: _ContractionLevel) -> DataFrame:
    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        relabelled = salted_join(df, level.nodes, "user_id", level.hubs)
        return relabelled.select("receiver_id", "label").toDF("user_id", "receiver_id")

    contracted_edges = relabel_and_reverse(relabel_and_reverse(edges))
    return contracted_edges.filter(col("user_id") != col("receiver_id")).distinct()


def _resolve_labels(
    levels: Sequence[_ContractionLevel], checkpoint: Materializer
) -> DataFrame:
    """Resolve each user's root label, working from the most contracted graph back to the original."""
    labels = levels[-1].nodes
    for step, level in enumerate(reversed(levels[:-1]), start=1):
        roots = labels.select("user_id", "label").toDF("label", "root")
        # Only a hub can have many nodes merged into it, so a level's hubs are also the hot keys of this join.
        with_roots = salted_join(level.nodes, roots, "label", level.hubs, "left")
        labels = with_roots.select(
            "user_id", "contacts", coalesce("root", "label").alias("label")
        )
        if step % CHECKPOINT_INTERVAL == 0 or level is levels[0]:
            labels = checkpoint(labels)
    return labels
