"""Late data handling, evaluated per row so that results do not depend on micro-batch boundaries."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallywatch.functions.clock import format_duration, to_instant
from tallywatch.functions.frames import union_by_name
from tallywatch.streaming.job import StreamJob
from tallywatch.streaming.landing import HEARTBEATS

EVENT_TIME = "event_time"


@dataclass(kw_only=True)
class WatermarkedJob(StreamJob):
    """A job that accepts rows delayed by at most ``lateness``, so it can evict the state of closed windows."""

    lateness: timedelta = timedelta(minutes=30)

    # RocksDB keeps state off the heap and spills it to disk, so a high-volume window cannot exhaust memory.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def is_timely(self) -> Column:
        """Return whether a row was ingested no earlier than its event time and at most ``lateness`` after it."""
        return col("ingested_at").between(col("time"), col("time") + lit(self.lateness))

    def watermarked(self, events_df: DataFrame) -> DataFrame:
        """Filter a stream to on-time rows and add an ``EVENT_TIME`` watermark that drops none of them.

        Filtering comes first so that future-dated events cannot advance the watermark. Heartbeats
        do advance it, and appear in the output as rows that are null in every other column.
        """
        on_time_df = events_df.filter(self.is_timely()).withColumn(
            EVENT_TIME, to_instant("time")
        )
        heartbeats_df = self.landing.stream(HEARTBEATS).select(
            to_instant("reached").alias(EVENT_TIME)
        )
        # Spark treats a row exactly on the watermark as late, hence the extra second.
        delay = format_duration(self.lateness + timedelta(seconds=1))
        return union_by_name([on_time_df, heartbeats_df]).withWatermark(
            EVENT_TIME, delay
        )
