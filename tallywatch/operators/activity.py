"""Daily feed and messaging activity aggregates per user."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    theta_sketch_estimate,
    to_date,
    when,
)

from tallywatch.functions.measures import action_counts, has_user, id_sketch, totals
from tallywatch.functions.segments import DIMENSIONS
from tallywatch.sources.schemas import MEASURES, MESSAGE_MEASURES

USER_DAY_KEY = ("user_id", "event_date")


class Population(Enum):
    """The users whose message activity is included in the data mart."""

    EVERYONE = "everyone"
    """All users. Those with no feed rows that day have unknown dimension values."""

    FEED_USERS = "feed-users"
    """Only users with feed activity and at least one received message, as in legacy marts."""


def aggregate_feed_activity(
    feed: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    period: Column | None = None,
) -> DataFrame:
    """Count views and likes by user, ``dimensions`` and ``period``, which defaults to ``event_date``."""
    period = to_date("time").alias("event_date") if period is None else period
    return feed.groupBy("user_id", period, *dimensions).agg(*action_counts())


def aggregate_message_pairs(messages: DataFrame) -> DataFrame:
    """Count messages by sender, receiver and ``event_date``."""
    event_date = to_date("time").alias("event_date")
    return messages.groupBy("user_id", "receiver_id", event_date).agg(
        count("*").alias("messages")
    )


def explode_message_directions(
    messages: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode each row into a sender row and a receiver row, with ``user_id``, ``other_id`` and ``is_sent``."""

    def build_direction(user_col: str, other_col: str, is_sent: bool) -> Column:
        return struct(
            col(user_col).alias("user_id"),
            col(other_col).alias("other_id"),
            lit(is_sent).alias("is_sent"),
        )

    directions = array(
        build_direction("user_id", "receiver_id", True),
        build_direction("receiver_id", "user_id", False),
    )
    return messages.select(inline(directions), *passthrough_cols)


def message_count_exprs() -> list[Column]:
    """Return ``messages_sent`` and ``messages_received`` aggregates for :func:`explode_message_directions` output."""
    is_sent = col("is_sent")
    return [
        count_if(is_sent).alias("messages_sent"),
        count_if(~is_sent).alias("messages_received"),
    ]


def aggregate_message_activity(message_pairs: DataFrame) -> DataFrame:
    """Compute the four message measures per user and day from :func:`aggregate_message_pairs` output.

    ``users_sent`` counts the user's distinct receivers and ``users_received`` their distinct senders.
    Null ids do not identify a single user, so each day has separate rows for null senders and null receivers.
    """
    is_sent = col("is_sent")
    has_other_id = col("other_id").isNotNull()
    per_direction = explode_message_directions(
        message_pairs, "event_date", "messages"
    ).select(
        *USER_DAY_KEY,
        when(~is_sent, col("messages")).alias("messages_received"),
        when(is_sent, col("messages")).alias("messages_sent"),
        (~is_sent & has_other_id).cast("int").alias("users_received"),
        (is_sent & has_other_id).cast("int").alias("users_sent"),
    )
    return _split_null_user_rows(
        per_direction.groupBy(*USER_DAY_KEY).agg(*totals(MESSAGE_MEASURES))
    )


def estimate_message_activity(messages: DataFrame) -> DataFrame:
    """Approximate :func:`aggregate_message_activity` in a single shuffle, using sketches for distinct counts."""
    is_sent = col("is_sent")
    estimates = [
        theta_sketch_estimate(id_sketch(when(condition, col("other_id")))).alias(name)
        for name, condition in (("users_sent", is_sent), ("users_received", ~is_sent))
    ]
    per_direction = explode_message_directions(
        messages, to_date("time").alias("event_date")
    )
    return _split_null_user_rows(
        per_direction.groupBy(*USER_DAY_KEY).agg(*message_count_exprs(), *estimates)
    )


def _split_null_user_rows(user_activity: DataFrame) -> DataFrame:
    """Split each row with a null ``user_id`` into a sent row and a received row.

    Grouping by direction instead would add a shuffle to the downstream join.
    """

    def mask_measures(suffix: str) -> Column:
        measures = [
            (col(name) if name.endswith(suffix) else lit(0)).alias(name)
            for name in MESSAGE_MEASURES
        ]
        return struct(*measures)

    combined = array(struct(*MESSAGE_MEASURES))
    split = array(mask_measures("sent"), mask_measures("received"))
    exploded = user_activity.select(
        *USER_DAY_KEY, inline(when(has_user(), combined).otherwise(split))
    )
    return exploded.filter(col("messages_sent") + col("messages_received") > 0)


def combine_activity(
    feed_activity: DataFrame,
    message_activity: DataFrame,
    population: Population = Population.EVERYONE,
) -> DataFrame:
    """Join the outputs of :func:`aggregate_feed_activity` and :func:`aggregate_message_activity` on user and day.

    If a user has several dimension combinations in a day, the message measures are repeated on each row.
    """
    if population is Population.FEED_USERS:
        joined = feed_activity.join(
            message_activity.filter(col("messages_received") > 0),
            list(USER_DAY_KEY),
            "left",
        )
    else:
        joined = feed_activity.join(message_activity, list(USER_DAY_KEY), "full")
    return joined.fillna(0, list(MEASURES))


def aggregate_daily_user_activity(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    population: Population = Population.EVERYONE,
    approximate: bool = False,
) -> DataFrame:
    """Compute all six measures by user, day and ``dimensions``, including null user ids.

    If ``approximate`` is true, distinct sender and receiver counts are estimated with sketches.
    """
    if approximate:
        message_activity = estimate_message_activity(messages)
    else:
        message_activity = aggregate_message_activity(aggregate_message_pairs(messages))
    return combine_activity(
        aggregate_feed_activity(feed, dimensions), message_activity, population
    )
