"""Community detection by label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, struct, when

from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import total, uniform_hash
from tallywatch.graphs.links import (
    CHECKPOINT_INTERVAL,
    SendFunction,
    assign_group_ids,
    sending_along,
)
from tallywatch.operators.skew import find_hot_keys, salted_join
from tallywatch.sources.scratch import (
    Materializer,
    materialize_and_count,
    materialize,
    workspace,
)

# Accounts with more contacts than this are not typical community members, so their votes are down-weighted.
COMMUNITY_CONTACTS = 20

# Vote weights are integers so that ties do not depend on summation order.
FULL_VOTE_WEIGHT = 1_000_000

# Updating only a fraction of users per iteration stops labels from oscillating between neighbours.
UPDATE_FRACTION = 0.75


def detect_communities(edges: DataFrame, most_sweeps: int = 1000) -> DataFrame:
    """Assign each user in a symmetric edge list to a community, identified by its smallest user id.

    Users adopt the label with the most votes among their contacts, keeping their own on a tie, until
    convergence. Hubs such as a support account are down-weighted so they do not merge communities.
    Raises :class:`RuntimeError` if not converged after ``most_sweeps`` iterations; a few dozen is typical.
    """
    with workspace(edges.sparkSession) as checkpoint:
        labels = _propagate_labels(checkpoint(edges), most_sweeps, checkpoint)
        return materialize(assign_group_ids(labels, "community", checkpoint))


def _propagate_labels(
    edges: DataFrame, most_sweeps: int, checkpoint: Materializer
) -> DataFrame:
    users = checkpoint(edges.groupBy("user_id").agg(count("*").alias("contacts")))
    hubs = find_hot_keys(users, "user_id", "contacts")
    weight = ceil(
        FULL_VOTE_WEIGHT * least(COMMUNITY_CONTACTS / col("contacts"), lit(1.0))
    )
    weighted_edges = salted_join(edges, users, "user_id", hubs).select(
        "user_id", "receiver_id", weight.alias("vote")
    )
    # Self-loops have no vote; they preserve each user's label and contact count across iterations.
    self_loops = users.withColumn("receiver_id", col("user_id"))

    labels = users.withColumn("label", col("user_id"))
    with sending_along(union_by_name([weighted_edges, self_loops]), hubs) as send:
        for iteration in range(1, most_sweeps + 1):
            labels = _vote_on_labels(labels, send, iteration)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == most_sweeps:
                labels, n_unconverged = materialize_and_count(
                    checkpoint, labels, ~col("is_settled")
                )
                if not n_unconverged:
                    return labels
    raise RuntimeError(f"labels still moved after {most_sweeps} sweeps")


def _vote_on_labels(labels: DataFrame, send: SendFunction, iteration: int) -> DataFrame:
    current_label = F.max(when(col("contacts").isNotNull(), col("label")))
    best_label = F.min(struct(-col("votes"), col("contacts").isNull(), "label"))[
        "label"
    ]
    should_update = uniform_hash("user_id", lit(iteration)) < UPDATE_FRACTION
    return (
        send(labels.select("user_id", "label"))
        .groupBy(col("receiver_id").alias("user_id"), "label")
        .agg(total("vote").alias("votes"), F.max("contacts").alias("contacts"))
        .groupBy("user_id")
        .agg(
            F.max("contacts").alias("contacts"),
            when(should_update, best_label).otherwise(current_label).alias("label"),
            (best_label == current_label).alias("is_settled"),
        )
    )
