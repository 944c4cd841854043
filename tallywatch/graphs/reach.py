"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, lit

from tallywatch.graphs.links import sending_along
from tallywatch.operators.skew import BROADCAST_ROWS, find_hot_keys, salted_join
from tallywatch.sources.schemas import BIGINT, INT, create_empty_df, build_schema
from tallywatch.sources.scratch import (
    Materializer,
    materialize_and_count,
    materialize,
    workspace,
)

FRONTIERS_PER_MERGE = 8


def find_reachable_from_top_sender(edges: DataFrame) -> DataFrame:
    """Return all users reachable from the sender with the highest out-degree, with their distance in ``hops``."""
    with workspace(edges.sparkSession) as checkpoint:
        return materialize(
            _breadth_first_search(
                checkpoint(edges.select("user_id", "receiver_id")), checkpoint
            )
        )


def _breadth_first_search(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    out_degrees = checkpoint(edges.groupBy("user_id").agg(count("*").alias("onward")))
    origin = out_degrees.orderBy(desc("onward"), "user_id").first()
    if origin is None:
        return create_empty_df(
            edges.sparkSession, build_schema(user_id=BIGINT, origin_id=BIGINT, hops=INT)
        )

    # Attach the receiver's out-degree to each edge so the size of the next hop is known in advance.
    hot_receivers = find_hot_keys(
        edges.groupBy("receiver_id").count(), "receiver_id", "count"
    )
    edges = salted_join(
        edges,
        out_degrees.toDF("receiver_id", "onward"),
        "receiver_id",
        hot_receivers,
        "left",
    )
    visited = frontier = out_degrees.filter(
        col("user_id") == origin.user_id
    ).withColumn("hops", lit(0))
    hops, n_edges = 0, origin.onward
    with sending_along(edges, find_hot_keys(out_degrees, "user_id", "onward")) as send:
        while n_edges:
            hops += 1
            frontier_edges = send(frontier.filter("onward > 0").select("user_id"))
            neighbours = frontier_edges.select(
                col("receiver_id").alias("user_id"), "onward"
            ).distinct()
            unseen = _filter_unvisited(
                neighbours, visited.drop("onward"), are_few=n_edges <= BROADCAST_ROWS
            )
            frontier, n_edges = materialize_and_count(
                checkpoint, unseen.withColumn("hops", lit(hops)), col("onward")
            )
            visited = visited.unionByName(frontier)
            if hops % FRONTIERS_PER_MERGE == 0:
                visited = checkpoint(visited.hint("rebalance"))
    return visited.select(
        "user_id", lit(origin.user_id).cast(BIGINT).alias("origin_id"), "hops"
    )


def _filter_unvisited(
    neighbours: DataFrame, visited: DataFrame, are_few: bool
) -> DataFrame:
    """Return the unvisited neighbours. If ``are_few``, broadcast them to avoid shuffling ``visited``."""
    if are_few:
        visited = broadcast(visited.join(broadcast(neighbours), "user_id", "left_semi"))
    # An anti join could be pushed below the distinct, where a receiver with high in-degree is a hot key.
    return neighbours.join(visited, "user_id", "left").filter(col("hops").isNull())
