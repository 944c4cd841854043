"""Queries for 15-minute metrics and their alerts. Queries that write use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.functions.clock import BUCKET, DAY, time_literal
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.periods import Period
from tallywatch.functions.segments import SEGMENT_COLUMNS
from tallywatch.jobs.alerts import (
    CHART_COLUMNS,
    catch_up_alerts,
    replay_alerts,
    run_alerts,
)
from tallywatch.operators import (
    alerts,
    buckets,
    hindsight,
    incidents,
    outages,
    seasonality,
)
from tallywatch.operators.coverage import compute_schedule_coverage
from tallywatch.operators.detector import IqrDetector, format_detector_output
from tallywatch.plans.schedule import (
    AFTERNOON_RUN,
    ALERT_PERIOD,
    CLOSED_BUCKETS,
    COMPLETE_DAYS,
    FIRST_DAY,
)
from tallywatch.sources.inputs import read_events, read_feed, read_input, read_messages
from tallywatch.sources.schemas import ALERT_RULES, INCIDENTS, JOB_RUNS
from tallywatch.sources.scratch import new_scratch_path


def anomaly_alert_run(spark: SparkSession, source: str) -> DataFrame:
    """Run anomaly detection once on the five metrics, send breaches to the outbox and return all results."""
    return run_alerts(spark, source, new_scratch_path(spark, "alerts"), AFTERNOON_RUN)


def scheduled_alert_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Replay each logged alert run on the events available at run time and return the delivered alerts."""
    return replay_alerts(spark, source, new_scratch_path(spark, "alerts"))


def alert_chart_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Return the chart data sent with each historical alert, as of the run that raised it."""
    charts = catch_up_alerts(
        spark, source, new_scratch_path(spark, "alerts"), FIRST_DAY, AFTERNOON_RUN
    )
    return charts.drop("destination", "kind").withColumnRenamed("subject", "metric")


def schedule_coverage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the logged runs for missed or repeated buckets and days, and count unprocessed events."""
    job_schedules = {
        "alerts": (CLOSED_BUCKETS, BUCKET),
        "report": (COMPLETE_DAYS, DAY),
        "mart": (COMPLETE_DAYS, DAY),
    }
    return compute_schedule_coverage(
        union_by_name(read_events(spark, source)),
        read_input(spark, source, JOB_RUNS),
        job_schedules,
    )


def alert_revision_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check the logged runs against the complete data to identify confirmed, false and missed alerts."""
    runs = hindsight.get_started_runs(read_input(spark, source, JOB_RUNS), "alerts")
    return hindsight.audit_alert_revisions(*read_events(spark, source), runs)


def bucket_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the five metrics for every closed bucket, with ascending and descending row numbers."""
    is_closed = col("time") < time_literal(CLOSED_BUCKETS.end)
    feed, messages = (events.filter(is_closed) for events in read_events(spark, source))
    return buckets.with_bucket_positions(
        buckets.with_ctr(buckets.compute_bucket_counts(feed, messages))
    )


def iqr_bands(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling quartiles and the centred IQR band for each metric and bucket."""
    bands = IqrDetector().bands(_read_metric_series(spark, source))
    return format_detector_output(
        bands, "metric", "ts", "value", "q25", "q75", "iqr", "low", "up"
    )


def alert_history_replay(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the detector, evaluating each bucket as if it were the latest, and return the alerts."""
    return format_detector_output(
        IqrDetector().judge(_read_metric_series(spark, source)).filter("is_alert"),
        *CHART_COLUMNS,
        "deviation"
    )


def alert_chart_context(spark: SparkSession, source: str) -> DataFrame:
    """Return the values and bands since yesterday for each currently alerting metric."""
    return format_detector_output(
        IqrDetector().alerting_bands(_read_metric_series(spark, source, ALERT_PERIOD)),
        *CHART_COLUMNS
    )


def alert_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group each metric's consecutive alerts into episodes."""
    return alerts.group_alert_episodes(
        IqrDetector().judge(_read_metric_series(spark, source))
    )


def alert_root_cause(spark: SparkSession, source: str) -> DataFrame:
    """Return the OS, gender and age segments with the largest change for each alert on views or likes."""
    return alerts.rank_root_causes(*read_events(spark, source))


def incident_detection_times(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each logged incident was detected and its time to detection in minutes."""
    breaches = (
        IqrDetector().judge(_read_metric_series(spark, source)).filter("is_alert")
    )
    return incidents.compute_detection_times(
        breaches, read_input(spark, source, INCIDENTS)
    )


def incident_impact(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each logged incident's impact on views, likes and messages."""
    return incidents.estimate_incident_impact(
        _read_filled_counts(spark, source), read_input(spark, source, INCIDENTS)
    )


def gap_filled_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Run anomaly detection on gap-filled buckets so that outages can trigger alerts."""
    detection_results = IqrDetector().judge(
        buckets.unpivot_metrics(_read_filled_counts(spark, source))
    )
    return format_detector_output(detection_results, *CHART_COLUMNS, "is_alert")


def slow_drift_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Detect sustained drift from the previous week's baseline, which the adaptive IQR band would miss."""
    return seasonality.detect_drifts(
        buckets.unpivot_metrics(
            _read_filled_counts(spark, source), metrics=buckets.COUNT_METRICS
        )
    )


def segment_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Detect anomalies per OS, gender and age segment, since overall totals can mask them."""
    return format_detector_output(
        alerts.detect_segment_breaches(read_feed(spark, source)),
        *SEGMENT_COLUMNS,
        *CHART_COLUMNS
    )


def rule_based_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every stored alert rule over the full history and return the breaches."""
    breaches = alerts.detect_rule_breaches(
        read_feed(spark, source), read_input(spark, source, ALERT_RULES)
    )
    return format_detector_output(
        breaches, "rule_id", "ts", "destination", "value", "low", "up"
    )


def sender_spike_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Detect spikes and drops in each sender's daily message count."""
    return alerts.detect_sender_spikes(read_messages(spark, source))


def silence_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Detect outage intervals in which the feed or the messenger recorded no events."""
    return outages.detect_outages(
        *read_events(spark, source, CLOSED_BUCKETS), CLOSED_BUCKETS
    )


def seasonal_bucket_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each bucket with the same time of day on the previous seven days."""
    return seasonality.with_seasonal_baselines(_read_metric_series(spark, source))


def seasonal_median_polish(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each segment's views into a robust daily baseline and residuals using median polish."""
    grid = seasonality.build_segment_view_grid(
        read_feed(spark, source, COMPLETE_DAYS), COMPLETE_DAYS
    )
    return seasonality.median_polish(grid, SEGMENT_COLUMNS, "views")


def _read_metric_series(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    return buckets.unpivot_metrics(
        buckets.compute_bucket_counts(*read_events(spark, source, period))
    )


def _read_filled_counts(spark: SparkSession, source: str) -> DataFrame:
    return buckets.compute_filled_bucket_counts(
        *read_events(spark, source, CLOSED_BUCKETS), CLOSED_BUCKETS
    )
