"""Streaming jobs that accept arbitrarily late data: each micro-batch updates a :class:`RunningTable`."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallywatch.jobs.running import (
    RunningBuckets,
    RunningKpis,
    RunningMart,
    RunningTable,
)
from tallywatch.streaming.job import StreamJob


class IncrementalTableJob(StreamJob):
    """Incrementally update a table of type ``kept`` from the landing zone, in size-limited micro-batches."""

    kept: ClassVar[type[RunningTable]]
    rows_per_core = 20_000_000

    def writers(self) -> Mapping[str, DataStreamWriter]:
        target_table = self.kept(self.spark, self.target)
        events_df = target_table.events(
            *(self.landing.stream(table, in_portions=True) for table in self.inputs)
        )
        return {
            target_table.output.name: events_df.writeStream.foreachBatch(
                target_table.revise
            )
        }

    def result(self) -> DataFrame:
        return self.kept(self.spark, self.target).table.read()


class BucketMetrics(IncrementalTableJob):
    """Incrementally update the five 15-minute metrics, correcting buckets when late events arrive."""

    kept, inputs = RunningBuckets, RunningBuckets.inputs

    def result(self) -> DataFrame:
        return super().result().drop("date")


class DeduplicatedKpis(IncrementalTableJob):
    """Incrementally update daily feed KPIs, deduplicating redelivered events."""

    kept, inputs = RunningKpis, RunningKpis.inputs


class MartUpsert(IncrementalTableJob):
    """Incrementally update the data mart."""

    kept, inputs = RunningMart, RunningMart.inputs
