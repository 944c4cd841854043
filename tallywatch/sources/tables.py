"""Parquet output tables, with idempotent writes that can be retried after a failure."""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tallywatch.functions.frames import repartition_by_keys
from tallywatch.sources.folders import FileSystemClient
from tallywatch.sources.inputs import DAY_COLUMN
from tallywatch.sources.schemas import Table, create_empty_df
from tallywatch.sources.scratch import workspace

# Salt values per day. Adaptive execution coalesces small shuffle partitions and splits large ones.
WRITERS_PER_DAY = 8


def collect_distinct_dates(df: DataFrame, date_column: str = DAY_COLUMN) -> list[date]:
    """Collect a column's distinct dates, sorted. The result is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def write_partition(df: DataFrame, path: str, **partition_spec: object) -> DataFrame:
    """Overwrite one table partition with ``df`` and return a DataFrame over the written files."""
    partition_path = "/".join(
        [path, *(f"{name}={value}" for name, value in partition_spec.items())]
    )
    df.write.mode("overwrite").parquet(partition_path)
    return df.sparkSession.read.schema(df.schema).parquet(partition_path)


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Set append mode with a new attempt ID; with the default, Hadoop also commits files from a killed write."""
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


class FileLayout(Enum):
    """How the rows of a date partition are distributed across files."""

    ONE_FILE = auto()
    """One file per partition, for aggregates that stay small regardless of event volume."""

    SIZED_FILES = auto()
    """Rebalanced into evenly sized files, so a large partition is written by many tasks."""

    AS_READ = auto()
    """Written without a shuffle, for input that mostly belongs to a single date."""


@dataclass(frozen=True)
class DayTable:
    """A Parquet table partitioned by a date column, then by any ``within_day`` columns.

    Files are sorted by ``order``. Reads return an empty DataFrame until the first write.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str = DAY_COLUMN
    within_day: Sequence[str] = ()
    layout: FileLayout = FileLayout.ONE_FILE
    order: Sequence[str] = ()

    def create(self) -> "DayTable":
        """Create the table if it does not exist."""
        FileSystemClient(self.spark, self.path).make(self.path)
        return self

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table in schema column order. If ``days`` is given, list only those partitions."""
        read_path = (
            self.path
            if days is None
            else f"{self.path}/{self.day}={{{','.join(map(str, days))}}}"
        )
        try:
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(read_path)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_empty_df(self.spark, self.schema)
        return df.select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Not idempotent: a retry writes duplicates."""
        configure_append(self._writer(df)).parquet(self.path)

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        days: Collection[date] | None = None,
    ) -> None:
        """Append rows whose key is not in the table yet. Idempotent if ``key_columns`` are non-null.

        Pass the ``days`` covered by ``df`` to limit the anti join to those partitions.
        """
        self.append(df.join(self.read(days), list(key_columns), "left_anti"))

    def upsert_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        Spark stages the new files and swaps them in only once all of them are written.
        """
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Like :meth:`upsert_days`, but also truncate partitions in ``days`` that have no rows in ``df``."""
        fs = FileSystemClient(self.spark, self.path)
        stale_days = {day for day in days if fs.exists(f"{self.path}/{self.day}={day}")}
        if not stale_days:
            self.upsert_days(df)
            return
        with workspace(self.spark) as materialize:
            self.upsert_days(df := materialize(df))
            stale_days -= set(collect_distinct_dates(df, self.day))
        for day in stale_days:
            write_partition(
                create_empty_df(self.spark, self.schema).drop(self.day),
                self.path,
                **{self.day: day},
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.layout is FileLayout.ONE_FILE:
            df = repartition_by_keys(df, self.day)
        elif self.layout is FileLayout.SIZED_FILES:
            salted_df = df.withColumn(
                "writer", pmod(F.hash(*df.columns), lit(WRITERS_PER_DAY))
            )
            df = salted_df.hint("rebalance", self.day, "writer").drop("writer")
        if self.order:
            df = df.sortWithinPartitions(self.day, *self.within_day, *self.order)
        return df.write.partitionBy(self.day, *self.within_day)


@dataclass(frozen=True)
class CatalogTable:
    """A date-partitioned aggregate table like :class:`DayTable`, registered in Spark's catalog as ``name``."""

    spark: SparkSession
    name: str
    declared: Table

    def create(self) -> "CatalogTable":
        """Create the table, partitioned by ``event_date``, if it does not exist."""
        empty_df = create_empty_df(self.spark, self.declared.schema)
        empty_df.write.saveAsTable(self.name, mode="ignore", partitionBy=DAY_COLUMN)
        return self

    def read(self) -> DataFrame:
        """Read the table in schema column order."""
        return self.declared.conform(self.spark.table(self.name))

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Not idempotent: a retry writes duplicates."""
        repartition_by_keys(self._in_stored_order(df), DAY_COLUMN).write.insertInto(
            self.name
        )

    def upsert_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self.replace_days(df, ())

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Like :meth:`upsert_days`, but also truncate partitions in ``days`` that have no rows in ``df``.

        Each existing partition gets a static overwrite: a dynamic overwrite depends on a session setting
        and would wipe the table without it. New partitions are appended in a single write.
        """
        with workspace(self.spark) as materialize:
            df, day_col = materialize(self._in_stored_order(df)), col(DAY_COLUMN).cast(
                "string"
            )
            affected_days = [str(day) for day in {*days, *collect_distinct_dates(df)}]
            stale_days = [
                str(day)
                for day in collect_distinct_dates(
                    self.read().filter(day_col.isin(affected_days))
                )
            ]
            for day in stale_days:
                statement = f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({DAY_COLUMN} = '{day}') TABLE {{new}}"
                self.spark.sql(
                    statement,
                    {"name": self.name},
                    new=df.filter(day_col == day).drop(DAY_COLUMN),
                )
            self.append(df.filter(~day_col.isin(stale_days)))

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        target_df = self.spark.table(self.name)
        self.declared.conform(target_df)
        return df.select(*target_df.columns)
