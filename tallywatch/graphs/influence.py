"""Weighted PageRank."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import total
from tallywatch.graphs.links import CHECKPOINT_INTERVAL, sending_along
from tallywatch.operators.activity import explode_message_directions
from tallywatch.operators.skew import find_hot_keys, salted_join
from tallywatch.sources.schemas import BIGINT, DOUBLE, create_empty_df, build_schema
from tallywatch.sources.scratch import Materializer, materialize, workspace


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank as ``influence``, weighting edges by ``messages``.

    The score of dangling nodes (users who send nothing) is redistributed evenly through a virtual node:
    edges into dangling nodes also point to it, and it has an edge to every user. Each iteration is then
    one join and one aggregation, with no total to collect to the driver in between.
    """
    with workspace(edges.sparkSession) as checkpoint:
        return materialize(
            _run_power_iteration(checkpoint(edges), iterations, damping, checkpoint)
        )


def _run_power_iteration(
    edges: DataFrame, iterations: int, damping: float, checkpoint: Materializer
) -> DataFrame:
    spark = edges.sparkSession
    users = checkpoint(
        explode_message_directions(edges, "messages")
        .groupBy("user_id")
        .agg(
            count("*").alias("degree"), total("messages", col("is_sent")).alias("sent")
        )
    )
    n_users, n_dangling = users.agg(count("*"), count_if(col("sent") == 0)).first()
    if n_users == 0:
        return create_empty_df(spark, build_schema(user_id=BIGINT, influence=DOUBLE))

    virtual_id = _find_unused_id(users)
    virtual_node = spark.range(virtual_id, virtual_id + 1, numPartitions=1).select(
        "id", lit(n_dangling / n_users)
    )
    scores = users.select("user_id", lit(1 / n_users).alias("influence")).union(
        virtual_node
    )
    # The dangling mass and the restart probability are both distributed like the initial scores.
    virtual_edges = scores.toDF("receiver_id", "part").withColumns(
        {"user_id": lit(virtual_id), "restart": (1 - damping) * col("part")}
    )
    user_edges = _build_transition_weights(
        edges, users, find_hot_keys(users, "user_id", "degree"), virtual_id
    )
    transitions = checkpoint(union_by_name([user_edges, virtual_edges]))

    new_score = F.sum("restart") + damping * F.sum(col("part") * col("influence"))
    with sending_along(
        transitions,
        find_hot_keys(transitions.groupBy("user_id").count(), "user_id", "count"),
    ) as send:
        for iteration in range(1, iterations + 1):
            scores = (
                send(scores)
                .groupBy("receiver_id")
                .agg(new_score)
                .toDF("user_id", "influence")
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores.filter(col("user_id") != virtual_id)


def _build_transition_weights(
    edges: DataFrame, users: DataFrame, hubs: Sequence[int], virtual_id: int
) -> DataFrame:
    """Compute each edge's transition weight (``part``), mirroring edges into dangling nodes to the virtual node."""
    weight = (col("messages") / col("sent")).alias("part")
    weighted_edges = salted_join(edges, users, "user_id", hubs).select(
        "user_id", "receiver_id", weight
    )
    dangling_nodes = users.filter(col("sent") == 0).select(
        col("user_id").alias("receiver_id")
    )
    edges_to_dangling = salted_join(
        weighted_edges, dangling_nodes, "receiver_id", hubs, "left_semi"
    )
    return union_by_name(
        [weighted_edges, edges_to_dangling.withColumn("receiver_id", lit(virtual_id))]
    )


def _find_unused_id(users: DataFrame) -> int:
    rng = random.Random(0)
    while True:
        candidate = rng.randrange(2**32, 2**62)
        if users.filter(col("user_id") == candidate).isEmpty():
            return candidate
