"""Anomaly detection for alert rules and senders, with episode grouping and root cause analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    stack,
    to_date,
    when,
)

from tallywatch.functions.clock import bucket_start
from tallywatch.functions.frames import repartition_by_keys, union_by_name
from tallywatch.functions.measures import (
    action_counts,
    finite_or_null,
    has_user,
    totals,
)
from tallywatch.functions.segments import DIMENSIONS, SEGMENT_COLUMNS, segment_array
from tallywatch.operators.buckets import (
    FEED_METRICS,
    unpivot_metrics,
    mask_logged_out_actions,
    count_rows_per_bucket,
    build_segment_series,
)
from tallywatch.operators.detector import (
    DEFAULT_IQR_FACTOR,
    DEFAULT_HISTORY_ROWS,
    IqrDetector,
)
from tallywatch.sources.outbox import destination_or_default
from tallywatch.sources.schemas import FEED_MEASURES
from tallywatch.sources.scratch import materialize


def get_valid_rules(rules: DataFrame) -> DataFrame:
    """Apply defaults to the alert rules and filter out those that cannot be evaluated."""
    rules_with_defaults = rules.select(
        "rule_id",
        "metric",
        *SEGMENT_COLUMNS,
        coalesce("iqr_factor", lit(DEFAULT_IQR_FACTOR)).alias("factor"),
        coalesce("window_rows", lit(DEFAULT_HISTORY_ROWS)).alias("history"),
        destination_or_default(col("chat")).alias("destination"),
    )
    return rules_with_defaults.filter(
        col("metric").isin(*FEED_METRICS)
        & col("dimension").isin(*DIMENSIONS)
        & col("dimension_value").isNotNull()
        & (col("history") >= 1)
        & (finite_or_null("factor") >= 0)
    )


def detect_rule_breaches(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the buckets in which a rule's segment metric falls outside that rule's IQR bounds.

    Events are aggregated once, and rules with identical settings are evaluated together. Window frames
    have a fixed size, so the plan has one branch per history length.
    """
    valid_rules = get_valid_rules(rules)
    rule_keys = ["metric", *SEGMENT_COLUMNS, "factor", "history"]
    window_sizes = sorted(
        row[0] for row in valid_rules.select("history").distinct().collect()
    ) or [DEFAULT_HISTORY_ROWS]
    series = materialize(
        build_segment_series(feed).join(
            valid_rules.select(rule_keys).distinct(), ["metric", *SEGMENT_COLUMNS]
        )
    )
    branches = {
        n: repartition_by_keys(
            series.filter(col("history") == n), "metric", *SEGMENT_COLUMNS
        )
        for n in window_sizes
    }
    detections = union_by_name(
        IqrDetector(col("factor"), n).judge(df, rule_keys) for n, df in branches.items()
    )
    return detections.filter("is_alert").join(valid_rules, rule_keys)


def detect_sender_spikes(
    messages: DataFrame, detector: IqrDetector = IqrDetector()
) -> DataFrame:
    """Return the days on which a sender's message count falls outside the IQR bounds of their own active days."""
    daily_counts = (
        messages.filter(has_user())
        .groupBy("user_id", to_date("time").alias("event_date"))
        .agg(count("*").alias("messages_sent"))
        .withColumn("value", col("messages_sent").cast("double"))
    )
    breaches = detector.judge(daily_counts, ["user_id"], "event_date").filter(
        "is_alert"
    )
    return breaches.select("user_id", "event_date", "messages_sent", "low", "up")


def group_alert_episodes(
    detections: DataFrame, keys: Sequence[str] = ("metric",)
) -> DataFrame:
    """Group consecutive alerts into one row per episode, including its recovery timestamp."""
    series_window = Window.partitionBy(*keys).orderBy("ts")
    annotated = detections.withColumns(
        {
            "calm_rows": count_if(~col("is_alert")).over(series_window),
            "next_ts": lead("ts").over(series_window),
            "direction": when(col("value") < col("low"), "drop").otherwise("spike"),
        }
    )
    return (
        annotated.filter("is_alert")
        .groupBy(*keys, "calm_rows")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("buckets"),
            min_by("direction", "ts").alias("direction"),
            max_by("next_ts", "ts").alias("recovered_ts"),
        )
        .drop("calm_rows")
    )


def rank_root_causes(
    feed: DataFrame,
    messages: DataFrame,
    detector: IqrDetector = IqrDetector(),
    dimensions: Sequence[str] = DIMENSIONS,
    top_n: int = 3,
) -> DataFrame:
    """For each alert on views or likes, return the ``top_n`` values of each dimension by absolute change."""
    by_segment = materialize(
        mask_logged_out_actions(feed)
        .groupBy(bucket_start("time").alias("ts"), *dimensions)
        .agg(*action_counts())
        .select("ts", inline(segment_array(dimensions)), *FEED_MEASURES)
        .groupBy("ts", *SEGMENT_COLUMNS)
        .agg(*totals(FEED_MEASURES))
    )
    bucket_totals = (
        by_segment.filter(col("dimension") == dimensions[0])
        .groupBy("ts")
        .agg(*totals(FEED_MEASURES))
        .join(count_rows_per_bucket(messages, "messages"), "ts")
    )
    metric_window = Window.partitionBy("metric").orderBy("ts")
    comparison_buckets = (
        detector.judge(unpivot_metrics(bucket_totals, metrics=FEED_MEASURES))
        .withColumn("previous_ts", lag("ts").over(metric_window))
        .withColumn(
            "total_delta",
            (col("value") - lag("value").over(metric_window)).cast("bigint"),
        )
        .filter("is_alert")
        .select(
            "metric",
            "ts",
            "total_delta",
            stack(lit(2), "ts", lit(1), "previous_ts", lit(-1)).alias("bucket", "sign"),
        )
    )
    segment_counts = by_segment.withColumnRenamed("ts", "bucket").unpivot(
        ["bucket", *SEGMENT_COLUMNS], list(FEED_MEASURES), "metric", "count"
    )
    rank_window = Window.partitionBy("metric", "ts", "dimension").orderBy(
        -F.abs("delta"), "dimension_value"
    )
    return (
        segment_counts.join(comparison_buckets, ["metric", "bucket"])
        .groupBy("metric", "ts", "total_delta", *SEGMENT_COLUMNS)
        .agg(F.sum(col("sign") * col("count")).alias("delta"))
        .filter(col("delta") != 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "metric",
            "ts",
            "dimension",
            "place",
            "dimension_value",
            "delta",
            "total_delta",
        )
    )


def detect_segment_breaches(
    feed: DataFrame,
    detector: IqrDetector = IqrDetector(),
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return the buckets in which a segment's feed metric falls outside that segment's IQR bounds."""
    keys = [*SEGMENT_COLUMNS, "metric"]
    return detector.judge(
        repartition_by_keys(build_segment_series(feed, dimensions), *keys), keys
    ).filter("is_alert")
