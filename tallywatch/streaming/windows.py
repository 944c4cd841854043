"""Jobs that publish each window once, when the watermark closes it, and then evict its state."""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, session_window, to_date, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.functions.clock import BUCKET, HOUR, format_duration, from_instant
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import action_counts, has_user, totals
from tallywatch.operators.buckets import (
    ADDITIVE_COUNTS,
    build_bucket_increments,
    filter_complete_buckets,
    feed_user_count_expr,
    with_ctr,
)
from tallywatch.operators.engagement import SESSION_GAP
from tallywatch.sources.schemas import (
    ACTIONS,
    BIGINT,
    FEED,
    MESSAGES,
    TIME,
    build_schema,
)
from tallywatch.sources.tables import DayTable
from tallywatch.streaming.job import Settings
from tallywatch.streaming.lateness import EVENT_TIME, WatermarkedJob
from tallywatch.streaming.sliding import SlidingWindowJob

UNLOAD_ON_COMMIT_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"


def compute_closed_bucket_counts(
    feed_df: DataFrame, messages_df: DataFrame, width: timedelta = BUCKET
) -> DataFrame:
    """Compute counts for each closed bucket that has rows from both watermarked streams.

    Streaming aggregations do not support distinct counts, so rows are aggregated per user first.
    This also distributes the state of an open bucket across the cluster.
    """
    return filter_complete_buckets(
        build_bucket_increments(feed_df, messages_df)
        .groupBy(window(EVENT_TIME, format_duration(width)), "user_id")
        .agg(*totals(ADDITIVE_COUNTS))
        .groupBy("window")
        .agg(feed_user_count_expr(), *totals(ADDITIVE_COUNTS))
        .withColumn("ts", from_instant("window.start"))
    )


class AppendJob(WatermarkedJob):
    """Append finalised rows to the table ``name``, partitioned by the date of ``time_column``."""

    name: ClassVar[str]
    time_column: ClassVar[str]

    @abstractmethod
    def finished_rows(self) -> DataFrame:
        """Return the stream of finalised rows to append."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        return {self.name: self._file_sink(self._dated_rows(), self.name, "date")}

    def result(self) -> DataFrame:
        table = DayTable(
            self.spark, f"{self.target}/{self.name}", self._dated_rows().schema, "date"
        )
        return table.read().drop("date")

    def _dated_rows(self) -> DataFrame:
        return self.finished_rows().withColumn("date", to_date(self.time_column))

    def _file_sink(
        self, df: DataFrame, table_name: str, date_column: str
    ) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .partitionBy(date_column)
            .option("path", f"{self.target}/{table_name}")
        )


@dataclass(kw_only=True)
class ClosedBuckets(AppendJob):
    """Publish each bucket's metrics once, routing late and future-dated rows to ``untimely_events``."""

    width: timedelta = BUCKET

    inputs = (FEED, MESSAGES)
    name = "closed_buckets"
    time_column = "ts"

    def finished_rows(self) -> DataFrame:
        feed_df, messages_df = (
            self.watermarked(self.landing.stream(table))
            for table in (ACTIONS, MESSAGES)
        )
        return with_ctr(
            compute_closed_bucket_counts(feed_df, messages_df, self.width)
        ).repartition(to_date("ts"))

    def writers(self) -> Mapping[str, DataStreamWriter]:
        events_df = union_by_name(
            self.landing.stream(t).withColumn("source_table", lit(t.name))
            for t in self.inputs
        )
        untimely_df = events_df.filter(~self.is_timely()).withColumn(
            "arrival_date", to_date("ingested_at")
        )
        untimely_writer = self._file_sink(
            untimely_df, "untimely_events", "arrival_date"
        )
        return {**super().writers(), "untimely_events": untimely_writer}

    def start(
        self, every: timedelta | None = None, overrides: Settings | None = None
    ) -> list[StreamingQuery]:
        # Each run opens its own state stores, and executors would otherwise keep those of finished runs loaded.
        unload_on_commit = self.spark.conf.get(
            UNLOAD_ON_COMMIT_SETTING, str(every is None).lower()
        )
        return super().start(
            every, {UNLOAD_ON_COMMIT_SETTING: unload_on_commit, **(overrides or {})}
        )


@dataclass(kw_only=True)
class FeedSessions(AppendJob):
    """Publish each user's feed session once the watermark closes its session window."""

    gap: timedelta = SESSION_GAP

    inputs = (ACTIONS,)
    name = "feed_sessions"
    time_column = "session_end"
    # Merge sessions before the shuffle so that a hot key, such as a shared account, cannot overload one task.
    settings = {
        **AppendJob.settings,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def finished_rows(self) -> DataFrame:
        return (
            self.watermarked(self.landing.stream(ACTIONS).filter(has_user()))
            .groupBy("user_id", session_window(EVENT_TIME, format_duration(self.gap)))
            .agg(
                F.min("time").alias("session_start"),
                F.max("time").alias("session_end"),
                count("time").alias("actions"),
                *action_counts(),
            )
            .filter(col("actions") > 0)
            .drop("session_window")
        )


@dataclass(kw_only=True)
class SenderBursts(SlidingWindowJob):
    """Flag senders who message at least ``receivers`` distinct users in a sliding window of length ``within``."""

    receivers: int = 10
    within: timedelta = HOUR

    inputs = (MESSAGES,)
    name = "sender_bursts"
    schema = build_schema(
        user_id=BIGINT, window_start=TIME, receivers=BIGINT, messages=BIGINT
    )
    time_column = "window_start"

    def closed_rows(self) -> DataFrame:
        messages_df = self.landing.stream(MESSAGES).filter(has_user())
        return self.held_until_closed(
            messages_df, self.within, "user_id", "receiver_id"
        )

    def publish(self, closed_df: DataFrame, batch_id: int) -> None:
        bursts_df = (
            closed_df.filter(has_user())
            .groupBy("start", "user_id", "receiver_id")
            .agg(count("*").alias("messages"))
            .groupBy("start", "user_id")
            .agg(
                count("receiver_id").alias("receivers"),
                F.sum("messages").alias("messages"),
            )
            .filter(col("receivers") >= self.receivers)
        )
        self.store(
            bursts_df.withColumn("window_start", from_instant("start")), batch_id
        )
