"""Streaming ingestion of export files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tallywatch.functions.clock import HOUR, bucket_start
from tallywatch.jobs.ingest import ExportTables
from tallywatch.sources.schemas import EXPORT_LINES
from tallywatch.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Load export files as they arrive, into the same tables as the batch ingest."""

    inputs = (EXPORT_LINES,)

    def writers(self) -> Mapping[str, DataStreamWriter]:
        lines_df = self.landing.stream(EXPORT_LINES, in_portions=True)
        tables = ExportTables(self.spark, self.target)
        return {
            "export_ingest": lines_df.writeStream.foreachBatch(
                lambda batch_df, _: tables.load(batch_df)
            )
        }

    def result(self) -> DataFrame:
        """Count the ingested lines by source table, arrival hour and status."""
        arrival_hour = bucket_start("ingested_at", HOUR).alias("arrival_hour")
        lines_df = ExportTables(self.spark, self.target).read()
        return lines_df.groupBy("source_table", arrival_hour, "status").agg(
            count("*").alias("line_count")
        )
