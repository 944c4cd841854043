"""Edge lists from ``user_id`` to ``receiver_id``, and helpers shared by the graph algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tallywatch.functions.measures import is_between_distinct_users
from tallywatch.operators.activity import explode_message_directions
from tallywatch.operators.skew import (
    SALT,
    replicate_hot_keys,
    find_hot_keys,
    salted_join,
    salted,
)
from tallywatch.sources.scratch import Materializer, cached

CHECKPOINT_INTERVAL = 5

SendFunction = Callable[[DataFrame], DataFrame]


def build_message_edges(messages: DataFrame) -> DataFrame:
    """Build one directed edge per sender-receiver pair with its ``messages`` count, excluding self-loops."""
    pairs = messages.filter(is_between_distinct_users()).groupBy(
        "user_id", "receiver_id"
    )
    return pairs.agg(count("*").alias("messages"))


def build_mutual_contact_edges(messages: DataFrame) -> DataFrame:
    """Build edges in both directions between users who have each messaged the other."""
    endpoints = ("user_id", "receiver_id")
    mutual_pairs = (
        messages.filter(is_between_distinct_users())
        .groupBy(
            least(*endpoints).alias("user_id"),
            greatest(*endpoints).alias("receiver_id"),
        )
        .agg((F.min("user_id") != F.max("user_id")).alias("is_mutual"))
        .filter("is_mutual")
    )
    return explode_message_directions(mutual_pairs).select(
        "user_id", col("other_id").alias("receiver_id")
    )


@contextmanager
def sending_along(links: DataFrame, hubs: Sequence[int]) -> Iterator[SendFunction]:
    """Yield a function that joins per-user values to those users' outgoing edges.

    The edges stay cached, partitioned and sorted by join key, so each iteration shuffles only the values.
    """
    join_keys = ["user_id", SALT] if hubs else ["user_id"]
    keyed_edges = salted(links, "user_id", hubs) if hubs else links
    with cached(
        keyed_edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as sorted_edges:
        yield lambda df: sorted_edges.join(
            replicate_hot_keys(df, "user_id", hubs) if hubs else df, join_keys
        )


def assign_group_ids(
    labels: DataFrame, prefix: str, checkpoint: Materializer
) -> DataFrame:
    """Replace each user's arbitrary ``label`` with their group's id (its smallest user id) and size."""
    id_col = f"{prefix}_id"
    size_col = f"{prefix}_size"
    groups = checkpoint(
        labels.groupBy("label").agg(
            F.min("user_id").alias(id_col), count("*").alias(size_col)
        )
    )
    with_groups = salted_join(
        labels, groups, "label", find_hot_keys(groups, "label", size_col)
    )
    return with_groups.select("user_id", "contacts", id_col, size_col)
