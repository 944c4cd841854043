"""Engagement metrics: sessions, view-to-like attribution, reply times, top posts and heavy users."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lag,
    least,
    lit,
    percentile,
    row_number,
    struct,
    to_date,
    when,
)

from tallywatch.functions.clock import HOUR, bucket_start, seconds_between
from tallywatch.functions.measures import (
    action_counts,
    is_between_distinct_users,
    has_user,
    is_like,
    is_view,
    ratio,
    total,
    totals,
)
from tallywatch.operators.asof import with_latest_before
from tallywatch.operators.detector import DEFAULT_IQR_FACTOR
from tallywatch.operators.quantiles import compute_exact_quantiles
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.sources.scratch import keeps_only_result, materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(feed: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions, starting a new one after more than ``gap`` of inactivity.

    Events in the same ``gap``-wide time slot always share a session. They are pre-aggregated before
    the shuffle, so even a shared account has at most 48 rows per day to sort with the default gap.
    """
    slots = (
        feed.filter(has_user())
        .groupBy("user_id", bucket_start("time", gap).alias("slot"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("actions"),
            *action_counts(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    exceeds_gap = col("first_time") > lag("last_time").over(user_window) + lit(gap)
    return (
        slots.withColumn("follows_pause", exceeds_gap)
        .withColumn("visit", count_if("follows_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *totals(["actions", "views", "likes"]),
        )
        .drop("visit")
    )


@keeps_only_result
def session_kpis(visits: DataFrame) -> DataFrame:
    """Compute session count, depth and duration by start date from the output of :func:`sessionize`."""
    previous_date = lag("date").over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    duration_histogram = materialize(
        visits.withColumn("date", to_date("session_start"))
        .withColumn("opens_day", ~col("date").eqNullSafe(previous_date))
        .groupBy(
            "date", seconds_between("session_start", "session_end").alias("seconds")
        )
        .agg(
            count("*").alias("sessions"),
            count_if("opens_day").alias("users"),
            F.sum("actions").alias("actions"),
            count_if(col("likes") > 0).alias("liked_sessions"),
        )
    )
    daily_stats = duration_histogram.groupBy("date").agg(
        *totals(["sessions", "users", "actions", "liked_sessions"]),
        ratio(F.sum(col("seconds") * col("sessions")), F.sum("sessions")).alias(
            "mean_seconds"
        ),
    )
    medians = compute_exact_quantiles(
        duration_histogram, "date", "seconds", "sessions", {"median_seconds": 0.5}
    )
    return daily_stats.join(medians, "date")


@keeps_only_result
def like_delays(feed: DataFrame, horizon: timedelta = HOUR) -> DataFrame:
    """Compute daily view-to-like delays and counts of attributed and orphan likes.

    A like is attributed if the same user viewed the same post within the preceding ``horizon``.
    """
    is_attributable_view = is_view() & has_user() & col("post_id").isNotNull()
    actions = feed.filter(is_attributable_view | is_like()).select(
        "user_id", "post_id", "time", is_like().alias("is_like")
    )
    view_time = when(~col("is_like"), col("time"))
    delay = when(
        col("time") - col("viewed_at") <= horizon, seconds_between("viewed_at", "time")
    )
    delay_histogram = materialize(
        with_latest_before(
            actions, "viewed_at", view_time, ["user_id", "post_id"], ties=["is_like"]
        )
        .filter("is_like")
        .groupBy(to_date("time").alias("date"), delay.alias("seconds"))
        .agg(F.sum("copies").alias("likes"))
    )
    seconds = col("seconds")
    attributed_likes = total("likes", seconds.isNotNull())
    daily_stats = delay_histogram.groupBy("date").agg(
        total("likes").alias("likes"),
        attributed_likes.alias("attributed_likes"),
        total("likes", seconds.isNull()).alias("orphan_likes"),
        ratio(F.sum(seconds * col("likes")), attributed_likes).alias(
            "mean_delay_seconds"
        ),
    )
    medians = compute_exact_quantiles(
        delay_histogram, "date", "seconds", "likes", {"median_delay_seconds": 0.5}
    )
    return daily_stats.join(medians, "date", "left")


@keeps_only_result
def reply_times(messages: DataFrame) -> DataFrame:
    """Compute daily message, conversation and reply counts, and reply time quantiles.

    A reply is a message that follows one from the other participant. Duplicate rows count as one message.
    """
    sender = col("user_id")
    receiver = col("receiver_id")
    conversation_messages = messages.filter(is_between_distinct_users()).select(
        least(sender, receiver).alias("low_id"),
        greatest(sender, receiver).alias("high_id"),
        "time",
        (sender > receiver).alias("from_high"),
    )
    message_key = struct("time", "from_high")
    with_previous = with_latest_before(
        conversation_messages,
        "previous",
        message_key,
        ["low_id", "high_id"],
        ties=["from_high"],
    )
    event_date = to_date("time")
    is_reply = col("from_high") != col("previous.from_high")
    reply_delay = when(is_reply, seconds_between("previous.time", "time"))
    delay_histogram = materialize(
        with_previous.filter(~message_key.eqNullSafe(col("previous")))
        .groupBy(event_date.alias("date"), reply_delay.alias("seconds"))
        .agg(
            count("*").alias("messages"),
            count_if(~event_date.eqNullSafe(to_date("previous.time"))).alias(
                "conversations"
            ),
            count_if(is_reply).alias("replies"),
        )
    )
    daily_stats = delay_histogram.groupBy("date").agg(
        *totals(["messages", "conversations", "replies"])
    )
    quantiles = {"median_wait_seconds": 0.5, "p90_wait_seconds": 0.9}
    return daily_stats.join(
        compute_exact_quantiles(
            delay_histogram, "date", "seconds", "replies", quantiles
        ),
        "date",
        "left",
    )


def get_top_posts(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most viewed posts per day. Distinct viewers are counted only for those posts."""
    post_events = feed.filter(col("post_id").isNotNull()).withColumn(
        "date", to_date("time")
    )
    post_day_keys = ["date", "post_id"]
    rank_window = Window.partitionBy("date").orderBy(
        desc("views"), desc("likes"), "post_id"
    )
    top_posts = broadcast_if_small(
        post_events.groupBy(*post_day_keys)
        .agg(*action_counts())
        .filter(col("views") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    return (
        post_events.filter(is_view())
        .join(top_posts, post_day_keys)
        .groupBy("date", "place", "post_id", "views", "likes")
        .agg(count_distinct("user_id").alias("viewers"))
        .withColumn("ctr", ratio("likes", "views"))
    )


@keeps_only_result
def heavy_users(feed: DataFrame, factor: float = DEFAULT_IQR_FACTOR) -> DataFrame:
    """Return users whose daily feed row count is more than ``factor`` IQRs above that day's upper quartile."""
    user_days = materialize(
        feed.filter(has_user())
        .groupBy(to_date("time").alias("date"), "user_id")
        .agg(count("*").alias("actions"))
    )
    # Counts that sum to n have fewer than sqrt(2n) distinct values, so their histogram fits in memory.
    quartiles = percentile("actions", [0.25, 0.75], col("users"))
    thresholds = broadcast_if_small(
        user_days.groupBy("date", "actions")
        .agg(count("*").alias("users"))
        .groupBy("date")
        .agg(
            (quartiles[1] + factor * (quartiles[1] - quartiles[0])).alias("fence"),
            F.sum(col("actions") * col("users")).alias("all_actions"),
        )
    )
    return (
        user_days.join(thresholds, "date")
        .filter(col("actions") > col("fence"))
        .select(
            "date",
            "user_id",
            "actions",
            "fence",
            ratio("actions", "all_actions").alias("share"),
        )
    )
