"""Aggregate the monitored metrics per time bucket, in wide and long format.

Aggregating events into buckets dominates the cost. A series has at most 96 rows per day regardless
of event volume, so window partitions over a series are bounded by the date range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    to_date,
    when,
)

from tallywatch.functions.clock import BUCKET, bucket_start, hour_minute, time_literal
from tallywatch.functions.frames import materialize_as_literal, union_by_name
from tallywatch.functions.measures import (
    action_counts,
    has_user,
    is_like,
    is_view,
    ratio,
    totals,
    unbounded_ratio,
)
from tallywatch.functions.periods import Period
from tallywatch.functions.segments import DIMENSIONS, SEGMENT_COLUMNS, segment_array
from tallywatch.operators.activity import aggregate_feed_activity
from tallywatch.operators.segments import roll_up

FEED_METRICS = ("users_feed", "views", "likes", "ctr")
METRICS = (*FEED_METRICS, "messages")
COUNT_METRICS = ("users_feed", "views", "likes", "messages")
ADDITIVE_COUNTS = ("feed_rows", "views", "likes", "messages")


def mask_logged_out_actions(feed: DataFrame) -> DataFrame:
    """Set ``action`` to null on logged-out rows, so they keep a bucket non-empty but affect no metric."""
    return feed.withColumn("action", when(has_user(), col("action")))


def aggregate_feed_buckets(feed: DataFrame, width: timedelta = BUCKET) -> DataFrame:
    """Compute ``users_feed``, ``views`` and ``likes`` for each bucket ``ts`` with feed rows."""
    return (
        mask_logged_out_actions(feed)
        .groupBy(bucket_start("time", width).alias("ts"))
        .agg(count_distinct("user_id").alias("users_feed"), *action_counts())
    )


def count_rows_per_bucket(
    events: DataFrame, count_col: str, width: timedelta = BUCKET
) -> DataFrame:
    """Return the row count of each non-empty bucket ``ts`` as ``count_col``."""
    return events.groupBy(bucket_start("time", width).alias("ts")).agg(
        count("*").alias(count_col)
    )


def compute_bucket_counts(
    feed: DataFrame, messages: DataFrame, width: timedelta = BUCKET
) -> DataFrame:
    """Compute the ``COUNT_METRICS`` for each bucket that has both feed rows and messages."""
    return aggregate_feed_buckets(feed, width).join(
        count_rows_per_bucket(messages, "messages", width), "ts"
    )


def build_bucket_increments(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message events, adding each row's contribution to the ``ADDITIVE_COUNTS``.

    Streaming queries sum these instead of joining two aggregates. Rows without a ``time`` contribute
    nothing, and ``user_id`` is dropped from messages because only feed users are counted.
    """
    is_event = col("time").isNotNull()
    feed_flags = {
        "feed_rows": is_event,
        "views": has_user() & is_view(),
        "likes": has_user() & is_like(),
    }
    events = union_by_name(
        [
            feed.withColumns(feed_flags),
            messages.drop("user_id").withColumn("messages", is_event),
        ]
    )
    return events.withColumns({name: col(name).cast("int") for name in ADDITIVE_COUNTS})


def feed_user_count_expr() -> Column:
    """Return the ``users_feed`` aggregate expression for increments already summed per bucket and user."""
    return count_if(has_user() & (col("feed_rows") > 0)).alias("users_feed")


def filter_complete_buckets(bucket_totals: DataFrame) -> DataFrame:
    """Return the counts of buckets whose summed increments include both feed rows and messages."""
    return bucket_totals.filter((col("feed_rows") > 0) & (col("messages") > 0)).select(
        "ts", *COUNT_METRICS
    )


def build_bucket_grid(
    spark: SparkSession, period: Period, width: timedelta = BUCKET
) -> DataFrame:
    """Generate the start ``ts`` of every full bucket in ``period``, which must start on a bucket boundary."""
    bucket_indices = spark.range((period.end - period.start) // width)
    return bucket_indices.select(
        (time_literal(period.start) + lit(width) * col("id")).alias("ts")
    )


def align_to_grid(
    count_dfs: Sequence[DataFrame], period: Period, width: timedelta = BUCKET
) -> DataFrame:
    """Combine per-bucket counts from several DataFrames on a continuous time grid, filling gaps with zeros."""
    combined = union_by_name(
        [build_bucket_grid(count_dfs[0].sparkSession, period, width), *count_dfs]
    ).filter(period.holds("ts"))
    return combined.groupBy("ts").agg(*totals(combined.columns[1:]))


def compute_filled_bucket_counts(
    feed: DataFrame, messages: DataFrame, period: Period, width: timedelta = BUCKET
) -> DataFrame:
    """Like :func:`compute_bucket_counts`, but zero-fill missing buckets so that outages stay visible."""
    return align_to_grid(
        [
            aggregate_feed_buckets(feed, width),
            count_rows_per_bucket(messages, "messages", width),
        ],
        period,
        width,
    )


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr``, which is null where there are no views, and select the five published metrics."""
    return counts.withColumn("ctr", ratio("likes", "views")).select("ts", *METRICS)


def unpivot_metrics(
    counts: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to detector input: one ``value`` per key, ``ts`` and ``metric``. ``ctr`` can be infinite."""
    wide_metrics = counts.withColumn("ctr", unbounded_ratio("likes", "views"))
    values = wide_metrics.select(
        *keys, "ts", *[col(metric).cast("double") for metric in metrics]
    )
    return values.unpivot([*keys, "ts"], list(metrics), "metric", "value")


def build_segment_series(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build a time series per segment and feed metric, covering the buckets where the segment has rows."""
    activity = aggregate_feed_activity(
        mask_logged_out_actions(feed), dimensions, bucket_start("time").alias("ts")
    )
    counts = roll_up(
        activity,
        "ts",
        segment_array(dimensions),
        "users_feed",
        feed.count() * len(dimensions),
    )
    return unpivot_metrics(counts, SEGMENT_COLUMNS, FEED_METRICS)


def with_bucket_positions(metrics: DataFrame) -> DataFrame:
    """Add each bucket's date, time of day, and ascending and descending global row numbers.

    Rows are numbered within each date, then offset by a running count that needs only one row per day.
    """
    dated = materialize_as_literal(metrics.withColumn("date", to_date("ts")))
    bucket_count = col("count")
    date_window = Window.orderBy("date")
    offsets = (
        dated.groupBy("date")
        .count()
        .select(
            "date",
            (F.sum(bucket_count).over(date_window) - bucket_count).alias("earlier"),
            F.sum(bucket_count).over(Window.partitionBy()).alias("all_buckets"),
        )
    )
    position = col("earlier") + row_number().over(
        Window.partitionBy("date").orderBy("ts")
    )
    numbered = dated.join(offsets, "date").withColumn("oldest_first", position)
    return numbered.select(
        "ts",
        "date",
        hour_minute("ts").alias("hm"),
        *[name for name in metrics.columns if name != "ts"],
        "oldest_first",
        (col("all_buckets") - col("oldest_first") + 1).alias("newest_first"),
    )
