"""The landing zone where a loader writes Parquet files for the streaming jobs."""

import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.clock import time_literal
from tallywatch.functions.frames import get_parallelism
from tallywatch.operators.arrivals import assign_increment_number
from tallywatch.sources.folders import FileSystemClient
from tallywatch.sources.schemas import TIME, Table, build_schema

HEARTBEATS = Table("heartbeats", build_schema(reached=TIME))
# By default Spark silently skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "365000d"
BATCH_BYTES_PER_TASK = 256 << 20


class LandingZone:
    """A folder with one subfolder per table, written in ``ingested_at`` order, and one for heartbeats.

    Each delivery is committed by a folder rename, which must be atomic if a job is running concurrently.

    A heartbeat guarantees that all rows ingested up to its timestamp have landed. Without it a stream
    cannot tell an outage from a delay, and its last windows stay open until traffic resumes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder
        self._folders = FileSystemClient(spark, folder)

    def stream(self, table: Table, in_portions: bool = False) -> DataFrame:
        """Read the table as a stream with its declared schema, regardless of file age.

        ``in_portions`` splits a backlog into size-limited micro-batches. Use it only for jobs without a
        watermark: files are batched by modification time, not arrival order, which can make on-time rows late.
        """
        path = table.path(self._folder)
        self._folders.make(path)
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if in_portions:
            reader = reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_parallelism(self.spark)
            )
        return reader.parquet(path, recursiveFileLookup=True)

    def deliver(self, table: Table, df: DataFrame) -> None:
        """Validate ``df`` against the table's schema, stage it and commit all its files at once."""
        staging_path = self._staging_folder()
        table.conform(df).write.parquet(staging_path)
        self._release(table, staging_path)

    def deliver_in_parts(
        self, tables: Sequence[tuple[Table, DataFrame]], cutoffs: Sequence[datetime]
    ) -> Iterator[datetime]:
        """For each of the ascending ``cutoffs``, deliver the rows that arrived by then and yield the cutoff.

        Each table is partitioned in a single pass, regardless of the number of increments.
        """
        staging_path = self._staging_folder()
        for table, df in tables:
            numbered_df = table.conform(df).withColumn(
                "part", assign_increment_number(cutoffs)
            )
            numbered_df.write.partitionBy("part").parquet(table.path(staging_path))
        for increment, cutoff in enumerate(cutoffs):
            for table, _ in tables:
                self._release(table, f"{table.path(staging_path)}/part={increment}")
            yield cutoff

    def heartbeat(self, cutoff: datetime) -> None:
        """Write a heartbeat signalling that all rows ingested up to ``cutoff`` have landed."""
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            time_literal(cutoff).alias("reached")
        )
        self.deliver(HEARTBEATS, heartbeat_df)

    def _staging_folder(self) -> str:
        return f"{self._folder}/staging/{uuid.uuid4().hex}"

    def _release(self, table: Table, staging_path: str) -> None:
        """Move a staged folder into the table's landing folder. Empty increments have no folder to move."""
        if self._folders.exists(staging_path):
            self._folders.move(
                staging_path, f"{table.path(self._folder)}/{uuid.uuid4().hex}"
            )
