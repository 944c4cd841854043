"""Streaming anomaly alerts, evaluated as each time bucket closes."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from tallywatch.functions.clock import BUCKET, DAY, time_literal
from tallywatch.functions.texts import ALERT
from tallywatch.jobs.alerts import CHART_COLUMNS, send_alerts
from tallywatch.operators.buckets import METRICS, unpivot_metrics
from tallywatch.operators.detector import IqrDetector, format_detector_output
from tallywatch.sources.outbox import Outbox
from tallywatch.sources.schemas import (
    ACTIONS,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    MESSAGES,
    STRING,
    TIME,
    build_schema,
)
from tallywatch.sources.scratch import cached
from tallywatch.sources.tables import DayTable
from tallywatch.streaming.lateness import WatermarkedJob
from tallywatch.streaming.windows import compute_closed_bucket_counts

HISTORY_SCHEMA = build_schema(
    metric=STRING,
    ts=TIME,
    value=DOUBLE,
    low=DOUBLE,
    up=DOUBLE,
    is_alert=BOOLEAN,
    date=DATE,
    batch=BIGINT,
)


@dataclass(kw_only=True)
class AnomalyAlerts(WatermarkedJob):
    """Check each bucket for anomalies once, as it closes, using earlier buckets as the baseline.

    The history table stores every metric of every closed bucket with its detection result. A retried
    micro-batch overwrites its own partitions, and the outbox deduplicates alerts. Buckets at or after
    ``until`` are ignored.
    """

    detector: IqrDetector = IqrDetector()
    width: timedelta = BUCKET
    destination: str | None = None
    template: str = ALERT
    until: datetime = datetime.max

    inputs = (ACTIONS, MESSAGES)

    def writers(self) -> Mapping[str, DataStreamWriter]:
        feed_df, messages_df = (
            self.watermarked(self.landing.stream(table)) for table in self.inputs
        )
        closed_df = compute_closed_bucket_counts(feed_df, messages_df, self.width)
        return {"anomaly_alerts": closed_df.writeStream.foreachBatch(self._judge)}

    def result(self) -> DataFrame:
        """Return the anomalies detected so far."""
        return format_detector_output(
            self._history().read().filter("is_alert"), *CHART_COLUMNS
        )

    def _history(self) -> DayTable:
        return DayTable(
            self.spark,
            f"{self.target}/bucket_history",
            HISTORY_SCHEMA,
            "date",
            ["batch"],
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter(col("ts") < time_literal(self.until))) as closed_df:
            min_ts = closed_df.agg(F.min("ts")).first()[0]
            if min_ts is None:
                return
            scored_df = self.detector.judge(
                self._before(min_ts).unionByName(unpivot_metrics(closed_df))
            )
            with cached(
                scored_df.filter(col("ts") >= time_literal(min_ts))
            ) as results_df:
                output_df = results_df.withColumns(
                    {"date": to_date("ts"), "batch": lit(batch_id)}
                )
                self._history().upsert_days(output_df)
                outbox = Outbox(self.spark, self.target)
                send_alerts(
                    outbox,
                    results_df.filter("is_alert"),
                    lit(self.destination),
                    self.template,
                )

    def _before(self, ts: datetime) -> DataFrame:
        """Read the detector's lookback before ``ts``. Scan older partitions only if recent ones have too few rows."""
        is_earlier = col("ts") < time_literal(ts)
        lookback_rows = self.detector.reach * len(METRICS)
        history_df = (
            self._history().read([ts.date() - DAY, ts.date()]).filter(is_earlier)
        )
        if history_df.count() < lookback_rows:
            history_df = self._history().read().filter(is_earlier)
        return (
            history_df.select("metric", "ts", "value")
            .orderBy(desc("ts"))
            .limit(lookback_rows)
        )
