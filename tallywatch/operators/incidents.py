"""Join time buckets and alerts to the incidents logged by the on-call engineer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    struct,
    to_date,
    when,
)

from tallywatch.functions.clock import BUCKET, HOUR, seconds_between
from tallywatch.functions.measures import ratio
from tallywatch.operators.buckets import unpivot_metrics
from tallywatch.operators.seasonality import time_of_day_window

DEFAULT_INCIDENT_DURATION = HOUR


def join_overlapping_incidents(
    buckets: DataFrame, incidents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``incident_id`` of each incident that overlaps bucket ``ts``.

    Incidents without an end time are assumed to last an hour. Incidents are exploded by day and the
    date is used as a join key, so a bucket is only compared with incidents on the same day.
    """
    start = col("started_at")
    end = col("ended_at")
    ts = col("ts")
    incident_days = (
        incidents.withColumn(
            "ended_at", coalesce(end, start + lit(DEFAULT_INCIDENT_DURATION))
        )
        .filter(to_date(end) >= to_date(start))
        .select("incident_id", start, end)
        .withColumn("day", explode(sequence(to_date(start), to_date(end))))
    )
    overlaps = (to_date(ts) == col("day")) & (start < ts + lit(BUCKET)) & (end > ts)
    return buckets.join(incident_days, overlaps, how).select(
        *buckets.columns, "incident_id"
    )


def with_labels(buckets: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``label``: 1 for each bucket that an incident overlaps, else 0."""
    matches = join_overlapping_incidents(buckets, incidents, "left").groupBy(
        *buckets.columns
    )
    return matches.agg((count("incident_id") > 0).cast("int").alias("label"))


def compute_detection_times(breaches: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the alert count and the minutes to first alert for each incident.

    An alert can only be sent once its bucket closes. Ties for the first alert are broken by metric name.
    """
    incident_alerts = (
        join_overlapping_incidents(breaches.select("ts", "metric"), incidents)
        .groupBy("incident_id")
        .agg(count("*").alias("alerts"), F.min(struct("ts", "metric")).alias("first"))
    )
    return incidents.join(incident_alerts, "incident_id", "left").select(
        "incident_id",
        "kind",
        coalesce("alerts", lit(0)).alias("alerts"),
        col("first.metric").alias("first_metric"),
        (seconds_between("started_at", col("first.ts") + lit(BUCKET)) / 60).alias(
            "minutes_to_alert"
        ),
    )


def estimate_incident_impact(
    counts: DataFrame, incidents: DataFrame, days_around: int = 7
) -> DataFrame:
    """Compare actual and expected views, likes and messages during each incident.

    ``counts`` must be a dense time grid. A bucket's expected value is the median of the incident-free
    buckets at the same time of day on the surrounding days. Buckets without such a baseline are excluded.
    """
    non_incident_value = when(col("label") == 0, col("value"))
    baseline_window = time_of_day_window().rangeBetween(-days_around, days_around)
    with_baseline = (
        unpivot_metrics(
            with_labels(counts, incidents), ["label"], ["views", "likes", "messages"]
        )
        .withColumn(
            "expected", percentile(non_incident_value, 0.5).over(baseline_window)
        )
        .filter(col("expected").isNotNull())
    )
    return (
        join_overlapping_incidents(with_baseline, incidents)
        .groupBy("incident_id", "metric")
        .agg(
            count("*").alias("buckets"),
            F.sum("value").cast("bigint").alias("actual"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("change", ratio("actual", "expected") - 1)
    )
