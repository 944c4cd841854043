"""Queries that replay historical data through a streaming job, using new scratch directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.functions.clock import HOUR, time_literal
from tallywatch.plans.schedule import CLOSED_BUCKETS
from tallywatch.sources.scratch import new_scratch_path, temporary_folder
from tallywatch.streaming.alerts import AnomalyAlerts
from tallywatch.streaming.answers import UnansweredMessages
from tallywatch.streaming.exports import ExportIngest
from tallywatch.streaming.job import StreamJob
from tallywatch.streaming.landing import LandingZone
from tallywatch.streaming.running import BucketMetrics, DeduplicatedKpis, MartUpsert
from tallywatch.streaming.windows import ClosedBuckets, FeedSessions, SenderBursts

HORIZON = CLOSED_BUCKETS.end


def stream_bucket_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return metrics per 15-minute bucket, including all late-arriving events."""
    return _replay(BucketMetrics, spark, source)


def stream_deduplicated_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return daily feed KPIs computed from deduplicated events."""
    return _replay(DeduplicatedKpis, spark, source)


def stream_mart_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Return the mart for all dates, upserted on each micro-batch."""
    return _replay(MartUpsert, spark, source)


def stream_export_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Count export lines by table, arrival hour and validation status."""
    return _replay(ExportIngest, spark, source)


def stream_closed_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Return metrics for each closed 15-minute bucket, using only on-time events."""
    return _replay(ClosedBuckets, spark, source).filter(
        col("ts") < time_literal(HORIZON)
    )


def stream_anomaly_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return the anomalies detected as each bucket closes."""
    return _replay(AnomalyAlerts, spark, source, until=HORIZON)


def stream_feed_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return all completed feed sessions."""
    return _replay(FeedSessions, spark, source).filter(
        col("session_end") < time_literal(HORIZON)
    )


def stream_unanswered_messages(spark: SparkSession, source: str) -> DataFrame:
    """Count messages with no reply within an hour, per 15-minute bucket."""
    return _replay(UnansweredMessages, spark, source).filter(
        col("ts") < time_literal(HORIZON)
    )


def stream_sender_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Return the one-hour sliding windows in which a sender messaged at least ten distinct receivers."""
    bursts_df = _replay(SenderBursts, spark, source, receivers=10, within=HOUR)
    return bursts_df.filter(col("window_start") <= time_literal(HORIZON - HOUR))


def _replay(
    job: type[StreamJob], spark: SparkSession, source: str, **options: object
) -> DataFrame:
    with temporary_folder(spark) as landing_dir:
        return job(
            LandingZone(spark, landing_dir),
            new_scratch_path(spark, "stream"),
            **options
        ).replay(source)
