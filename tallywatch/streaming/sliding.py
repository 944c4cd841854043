"""Sliding windows that buffer packs of rows in the state store and aggregate them when the window closes."""

from abc import abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    struct,
    to_date,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallywatch.functions.clock import BUCKET, format_duration
from tallywatch.sources.schemas import BIGINT, DATE, build_schema
from tallywatch.sources.tables import DayTable
from tallywatch.streaming.lateness import EVENT_TIME, WatermarkedJob

ROWS_PER_PACK = 4096


class SlidingWindowJob(WatermarkedJob):
    """Write each window's aggregates once to the table ``name``. The slide interval is one bucket.

    A state entry per user pair and window would cost several writes, reads and deletes per message.
    Instead, each entry holds a pack of up to ``ROWS_PER_PACK`` consecutive rows from an input file.
    It is written once, and its size is unaffected by skew in user activity.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType]
    time_column: ClassVar[str]

    # A task holds a copy of each row for every window that contains it.
    rows_per_core = 400_000

    @abstractmethod
    def closed_rows(self) -> DataFrame:
        """Return the stream to aggregate, built with :meth:`held_until_closed`."""

    @abstractmethod
    def publish(self, closed_df: DataFrame, batch_id: int) -> None:
        """Aggregate the windows closed by a micro-batch and write the result with :meth:`store`."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        return {self.name: self.closed_rows().writeStream.foreachBatch(self.publish)}

    def result(self) -> DataFrame:
        return self._table().read().drop("date", "batch")

    def held_until_closed(
        self, events_df: DataFrame, window_duration: timedelta, *columns: Column | str
    ) -> DataFrame:
        """Buffer on-time rows per window and emit their ``columns`` with the window's ``start`` when it closes.

        All rows of a window are emitted in the same micro-batch, including heartbeats, which have a null user.
        """
        pack_id = xxhash64(
            "_metadata.file_path", floor(col("_metadata.row_index") / ROWS_PER_PACK)
        )
        return (
            self.watermarked(events_df.withColumn("pack", pack_id))
            # Heartbeats have no pack ID, and the state key must not become nullable when one arrives.
            .withColumn("pack", coalesce("pack", lit(0)))
            # Repartition first, or a single task would expand every row of a large file into its windows.
            .repartition("pack")
            .groupBy(
                "pack",
                window(
                    EVENT_TIME,
                    format_duration(window_duration),
                    format_duration(BUCKET),
                ),
            )
            .agg(collect_list(struct(*columns)).alias("rows"))
            .select("window.start", inline("rows"))
        )

    def store(self, summary_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's aggregates idempotently: a retried batch overwrites its own partitions."""
        output_df = summary_df.withColumns(
            {"date": to_date(self.time_column), "batch": lit(batch_id)}
        )
        self._table().upsert_days(output_df)

    def _table(self) -> DayTable:
        table_schema = StructType(
            [*self.schema, *build_schema(date=DATE, batch=BIGINT)]
        )
        return DayTable(
            self.spark, f"{self.target}/{self.name}", table_schema, "date", ["batch"]
        )
