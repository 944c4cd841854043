"""Input table readers. Each reader validates the table against its declared schema.

A source is a directory of Parquet tables, or ``catalog:NAMESPACE`` for tables in the Spark catalog.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallywatch.functions.clock import ingested_between, date_literal
from tallywatch.functions.periods import Period
from tallywatch.sources.folders import FileSystemClient
from tallywatch.sources.schemas import FEED, MESSAGES, TABLES, Table, create_empty_df

DAY_COLUMN = "event_date"
ARRIVAL_COLUMN = "arrival_date"
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Source:
    """A source location with read options. ``names`` overrides the catalog name of individual tables.

    If ``adapt`` is set, :meth:`Table.adapt` is applied before schema validation.
    """

    location: str = f"{CATALOG_PREFIX}default"
    names: Mapping[str, str] = field(default_factory=dict)
    adapt: bool = False

    @classmethod
    def of(cls, source: "Place") -> "Source":
        """Convert a location string to a ``Source``, or return an existing ``Source`` unchanged."""
        return cls(source) if isinstance(source, str) else source

    def catalog_name(self, table: Table) -> str | None:
        """Return the table's catalog name, or None for a path-based table."""
        if table.name in self.names or not self.location.startswith(CATALOG_PREFIX):
            return self.names.get(table.name)
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table.name}"


SourceLike = str | Source


def read_input(spark: SparkSession, source: SourceLike, table: Table) -> DataFrame:
    """Read an entire input table."""
    return table.conform(_read_table(spark, source, table))


def read_period(
    spark: SparkSession, source: SourceLike, table: Table, period: Period | None
) -> DataFrame:
    """Read the rows of ``table`` with an event time in ``period``, or all rows if it is None.

    Uses partition pruning if the table is partitioned by ``event_date``.
    """
    df = _read_table(spark, source, table)
    if period is None:
        return table.conform(df)
    if DAY_COLUMN in df.columns:
        start_date = date_literal(period.first_day)
        end_date = date_literal(period.last_day)
        df = df.filter(col(DAY_COLUMN).between(start_date, end_date))
    return table.conform(df).filter(period.holds())


def read_days(
    spark: SparkSession, source: SourceLike, table: Table, days: Collection[date]
) -> DataFrame:
    """Read events for possibly non-consecutive ``days``, pruning partitions like :func:`read_period`."""
    df = _read_table(spark, source, table)
    date_literals = [date_literal(day) for day in days]
    if DAY_COLUMN in df.columns:
        df = df.filter(col(DAY_COLUMN).isin(date_literals))
    return table.conform(df).filter(to_date("time").isin(date_literals))


def read_feed(
    spark: SparkSession, source: SourceLike, period: Period | None = None
) -> DataFrame:
    """Read feed events (views and likes)."""
    return read_period(spark, source, FEED, period)


def read_messages(
    spark: SparkSession, source: SourceLike, period: Period | None = None
) -> DataFrame:
    """Read message events; ``user_id`` is the sender."""
    return read_period(spark, source, MESSAGES, period)


def read_events(
    spark: SparkSession, source: SourceLike, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read feed and message events, returned in the argument order that operators expect."""
    return read_feed(spark, source, period), read_messages(spark, source, period)


def read_arrivals(
    spark: SparkSession, source: SourceLike, after: datetime | None, until: datetime
) -> tuple[DataFrame, DataFrame]:
    """Read feed and message events ingested in ``(after, until]``, with no lower bound if ``after`` is None.

    Uses partition pruning if a table is partitioned by ``arrival_date``.
    """

    def read_table_arrivals(table: Table) -> DataFrame:
        df = _read_table(spark, source, table)
        if ARRIVAL_COLUMN in df.columns:
            start_date = date_literal((after or datetime.min).date())
            end_date = date_literal(until.date())
            df = df.filter(col(ARRIVAL_COLUMN).between(start_date, end_date))
        return table.conform(df).filter(ingested_between(after, until))

    return read_table_arrivals(FEED), read_table_arrivals(MESSAGES)


def register_views(spark: SparkSession, source: SourceLike) -> None:
    """Register each table present in the source as a temporary view of the same name."""
    for table in TABLES:
        if _table_exists(spark, Source.of(source), table):
            _read_table(spark, source, table).createOrReplaceTempView(table.name)


def _table_exists(spark: SparkSession, source: Source, table: Table) -> bool:
    if name := source.catalog_name(table):
        return spark.catalog.tableExists(name)
    return FileSystemClient(spark, source.location).exists(table.path(source.location))


def _read_table(
    spark: SparkSession, source_like: SourceLike, table: Table
) -> DataFrame:
    source = Source.of(source_like)
    name = source.catalog_name(table)
    try:
        df = (
            spark.table(name)
            if name
            else spark.read.parquet(table.path(source.location))
        )
    except AnalysisException as error:
        # Treat a directory with no files as a table that was created but not yet loaded.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, table.schema)
    return table.adapt(df) if source.adapt else df
