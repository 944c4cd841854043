"""User profiles derived from the denormalized attributes on each feed row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    to_date,
    when,
)

from tallywatch.functions.frames import first_by, union_by_name
from tallywatch.functions.measures import action_counts, has_user, totals
from tallywatch.functions.segments import DIMENSIONS
from tallywatch.operators.activity import (
    explode_message_directions,
    message_count_exprs,
)

LIFETIME_COUNTS = ("views", "likes", "messages_sent", "messages_received")


def compute_lifetime_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``LIFETIME_COUNTS`` for every feed user, sender and receiver."""
    events = union_by_name(
        [feed.select("user_id", "action"), explode_message_directions(messages)]
    )
    return (
        events.filter(has_user())
        .groupBy("user_id")
        .agg(*action_counts(), *message_count_exprs())
    )


def get_latest_attributes(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the attributes from each user's latest feed row, breaking ties by the greatest values."""
    attribute_history = (
        feed.filter(has_user())
        .groupBy("user_id", *dimensions)
        .agg(F.max("time").alias("time"))
    )
    latest = attribute_history.groupBy("user_id").agg(
        F.max(struct("time", *dimensions)).alias("latest")
    )
    return latest.select("user_id", "latest.*").drop("time")


def merge_events(
    feed: DataFrame, messages: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Merge events into the existing profile ``states`` and return the updated states.

    A state stores each attribute with its event time, and all fields merge by sum, min or max. The
    result is therefore independent of batch order and boundaries, and late events never overwrite newer values.
    """
    feed_states = (
        feed.filter(has_user())
        .groupBy("user_id", *DIMENSIONS)
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            *action_counts(),
        )
        .withColumns(
            {
                name: when(
                    col(name).isNotNull(), struct("last_seen", col(name).alias("value"))
                )
                for name in DIMENSIONS
            }
        )
    )
    is_sent = col("is_sent")
    message_states = (
        explode_message_directions(messages, "time")
        .filter(has_user())
        .groupBy("user_id")
        .agg(
            F.min(when(is_sent, col("time"))).alias("first_seen"),
            F.max(when(is_sent, col("time"))).alias("last_seen"),
            *message_count_exprs(),
        )
    )
    return (
        union_by_name(
            [feed_states, message_states]
            if states is None
            else [feed_states, message_states, states]
        )
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *totals(LIFETIME_COUNTS),
            *[F.max(name).alias(name) for name in DIMENSIONS],
        )
    )


def finalize_profiles(states: DataFrame) -> DataFrame:
    """Replace each timestamped attribute struct in the profile states with its value."""
    return states.withColumns({name: col(name)["value"] for name in DIMENSIONS})


def build_attribute_versions(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build an SCD Type 2 history of user attributes, using each day's most frequent combination."""
    combinations = (
        feed.filter(has_user())
        .groupBy("user_id", to_date("time").alias("valid_from"), *dimensions)
        .agg((-count("*")).alias("rarity"))
    )
    daily_attributes = first_by(
        combinations, ["user_id", "valid_from"], ["rarity", *dimensions]
    )

    user_window = Window.partitionBy("user_id")
    history_window = user_window.orderBy("valid_from")
    attributes = struct(*dimensions)
    changes = daily_attributes.withColumns(
        {
            "is_change": ~attributes.eqNullSafe(lag(attributes).over(history_window)),
            "days_left": count("*").over(user_window)
            - row_number().over(history_window)
            + 1,
        }
    ).filter("is_change")
    return changes.select(
        "user_id",
        "valid_from",
        lead("valid_from").over(history_window).alias("valid_to"),
        *dimensions,
        (col("days_left") - lead("days_left", default=0).over(history_window)).alias(
            "active_days"
        ),
    )
