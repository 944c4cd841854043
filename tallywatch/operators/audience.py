"""Audience metrics: active users, service overlap, retention and growth accounting.

Events are reduced to one row per user and day or week before applying window functions, so a user's
partition size is bounded by the date range regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
)

from tallywatch.functions.clock import has_valid_event_time, week_start
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import has_user, ratio, total
from tallywatch.operators.activity import explode_message_directions

ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def count_rolling_active_users(feed: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for each date with feed rows.

    Each active day starts a span that lasts at most until the user's next one. A user's spans never
    overlap, so they can be summed without exploding each user-day into the 28 dates it affects.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS.values())
    next_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = (
        feed.select("user_id", to_date("time").alias("date"))
        .distinct()
        .withColumn("span", least(datediff(next_date, "date"), lit(max_window_days)))
        .groupBy("date", "span")
        .agg(count("user_id").alias("users"))
    )
    days_since = col("days_since")
    return (
        spans.withColumn("days_since", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("date", days_since).alias("date"))
        .agg(
            (F.min(days_since) == 0).alias("has_rows"),
            *[
                total("users", days_since < days).alias(name)
                for name, days in ACTIVE_WINDOW_DAYS.items()
            ],
        )
        .filter("has_rows")
        .select("date", *ACTIVE_WINDOW_DAYS, ratio("dau", "mau").alias("stickiness"))
    )


def compute_audience_split(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily distinct users (not sender-receiver pairs) who use the feed, send, receive or combine these."""
    event_date = to_date("time").alias("date")
    activity = union_by_name(
        [
            feed.select("user_id", event_date),
            explode_message_directions(messages, event_date),
        ]
    )
    user_flags = activity.groupBy("date", "user_id").agg(
        F.max(has_user() & col("is_sent").isNull()).alias("reads"),
        F.max(has_user() & col("is_sent").eqNullSafe(True)).alias("sends"),
        F.max(has_user() & col("is_sent").eqNullSafe(False)).alias("receives"),
    )
    reads = col("reads")
    sends = col("sends")
    receives = col("receives")
    return user_flags.groupBy("date").agg(
        count_if(reads).alias("dau"),
        count_if(sends).alias("senders"),
        count_if(receives).alias("receivers"),
        count_if(reads & ~sends & ~receives).alias("feed_only"),
        count_if(~reads & (sends | receives)).alias("messenger_only"),
        count_if(reads & (sends | receives)).alias("both_services"),
        ratio(count_if(reads & sends), count_if(reads)).alias("sent_share"),
        ratio(count_if(reads & receives), count_if(reads)).alias("received_share"),
        ratio(count_if(sends), count_if(receives)).alias("people_srr"),
    )


def _get_active_periods(feed: DataFrame, period: Column) -> DataFrame:
    return (
        feed.filter(has_user() & has_valid_event_time())
        .select("user_id", period)
        .distinct()
    )


def compute_retention(feed: DataFrame) -> DataFrame:
    """Compute retention by cohort: users active exactly ``day_offset`` days after their first active date."""
    cohort_size = first("retained").over(
        Window.partitionBy("cohort_date").orderBy("day_offset")
    )
    return (
        _get_active_periods(feed, to_date("time").alias("date"))
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("retained"))
        .select(
            "cohort_date", "day_offset", cohort_size.alias("cohort_size"), "retained"
        )
        .withColumn("retention", ratio("retained", "cohort_size"))
    )


def compute_growth_accounting(feed: DataFrame) -> DataFrame:
    """Count each week's new, retained and returned users, and those who churned since the previous week."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    user_weeks = _get_active_periods(
        feed, week_start("time").alias("week_start")
    ).select(
        "week_start",
        datediff("week_start", lag("week_start").over(user_window)).alias("days_away"),
    )
    weekly_counts = user_weeks.groupBy("week_start").agg(
        count("*").alias("active_users"),
        count_if(col("days_away").isNull()).alias("new_users"),
        count_if(col("days_away") == 7).alias("retained_users"),
        count_if(col("days_away") > 7).alias("returned_users"),
    )
    # Copy each week's counts to the next week to compute churn: previously active minus retained users.
    is_current_week = col("days_ahead") == 0
    return (
        weekly_counts.withColumn("days_ahead", explode(lit([0, 7])))
        .groupBy(date_add("week_start", "days_ahead").alias("week_start"))
        .agg(
            F.max(is_current_week).alias("has_users"),
            *[
                total(name, is_current_week).alias(name)
                for name in ("new_users", "retained_users", "returned_users")
            ],
            (
                total("active_users", ~is_current_week)
                - total("retained_users", is_current_week)
            ).alias("lost_users"),
        )
        .filter("has_users")
        .drop("has_users")
    )
