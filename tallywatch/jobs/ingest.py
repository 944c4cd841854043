"""Ingestion jobs: load exports, deduplicate events and quarantine invalid rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date
from pyspark.sql.types import StructType

from tallywatch.functions.frames import union_by_name
from tallywatch.functions.periods import Period
from tallywatch.operators import quality
from tallywatch.operators.exports import (
    EXPORTED_TABLES,
    FIELD_TYPES,
    STATUS_OK,
    is_from_table,
    parse_lines,
)
from tallywatch.sources.inputs import (
    ARRIVAL_COLUMN,
    SourceLike,
    Source,
    read_events,
    read_feed,
    read_input,
)
from tallywatch.sources.schemas import (
    BIGINT,
    DATE,
    EXPORT_LINES,
    FEED,
    STRING,
    Table,
    build_schema,
)
from tallywatch.sources.scratch import cached
from tallywatch.sources.tables import DayTable, FileLayout, collect_distinct_dates


class ExportTables:
    """Output tables for export lines: the typed event tables and a quarantine table.

    The event tables are laid out so that ``target`` can be the source of any other job.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        def create_table(table: Table, path: str, extra_fields: StructType) -> DayTable:
            _, date_column, *subpartition_columns = extra_fields.names
            return DayTable(
                spark,
                path,
                StructType([*table.schema, *extra_fields]),
                date_column,
                subpartition_columns,
                FileLayout.AS_READ,
            ).create()

        lineage_fields = build_schema(
            line_id=BIGINT, event_date=DATE, arrival_date=DATE
        )
        self._typed = [
            (table, create_table(table, table.path(target), lineage_fields))
            for table in EXPORTED_TABLES
        ]
        quarantine_fields = build_schema(status=STRING, arrival_date=DATE)
        self._quarantine = create_table(
            EXPORT_LINES, f"{target}/quarantine/exports", quarantine_fields
        )

    def load(self, lines: DataFrame) -> None:
        """Append each line to exactly one table, unless that table already has its ``line_id``."""
        arrival_date = to_date("ingested_at")
        date_columns = {
            "event_date": coalesce(to_date("time"), arrival_date),
            ARRIVAL_COLUMN: arrival_date,
        }
        with cached(parse_lines(lines).withColumns(date_columns)) as parsed:
            days = collect_distinct_dates(parsed)
            is_valid = col("status") == STATUS_OK
            for table, day_table in self._typed:
                day_table.append_new(
                    parsed.filter(is_valid & is_from_table(table)), ["line_id"], days
                )
            self._quarantine.append_new(parsed.filter(~is_valid), ["line_id"], days)

    def read(self) -> DataFrame:
        """Return every stored line with its status and, for valid lines, its typed fields."""
        valid_dfs = [
            day_table.read().withColumns(
                {"source_table": lit(table.name), "status": lit(STATUS_OK)}
            )
            for table, day_table in self._typed
        ]
        lines = union_by_name([*valid_dfs, self._quarantine.read()])
        return lines.select(
            "line_id", "source_table", "ingested_at", "status", *FIELD_TYPES
        )


def ingest_exports(spark: SparkSession, source: SourceLike, target: str) -> DataFrame:
    """Load export lines into typed event tables and a quarantine table.

    Returns the status and parsed fields of each line.
    """
    lines = read_input(spark, source, EXPORT_LINES)
    tables = ExportTables(spark, target)
    tables.load(lines)
    return tables.read().drop("source_table", "ingested_at")


def compact_feed(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    run_time: datetime | None = None,
    days: int = 1,
) -> DataFrame:
    """Deduplicate the feed and rewrite it partitioned by day.

    With a ``run_time`` only the last complete ``days`` are rewritten, otherwise the whole history.
    """
    if Source.of(source).location.rstrip("/") == target.rstrip("/"):
        raise ValueError(
            "the target must differ from the source, whose feed would be overwritten"
        )
    feed = read_feed(
        spark, source, None if run_time is None else Period.days_before(run_time, days)
    )
    events = quality.deduplicate_events(feed).withColumn("event_date", to_date("time"))
    compacted_table = DayTable(
        spark, FEED.path(target), events.schema, layout=FileLayout.SIZED_FILES
    )
    compacted_table.upsert_days(events)
    return compacted_table.read().drop("event_date")


def profile_quality(spark: SparkSession, source: SourceLike, target: str) -> DataFrame:
    """Copy the events that fail validation to quarantine tables.

    Returns the number of failures per source, arrival date and rule.
    """
    feed, messages = read_events(spark, source)
    checks = {
        "feed": (feed, quality.feed_rules()),
        "messenger": (messages, quality.message_rules()),
    }
    failure_counts = []
    for name, (events, rules) in checks.items():
        invalid_rows = quality.get_invalid_rows(events, rules)
        path = f"{target}/quarantine/{name}"
        DayTable(
            spark,
            path,
            invalid_rows.schema,
            "arrival_date",
            layout=FileLayout.SIZED_FILES,
        ).upsert_days(invalid_rows)
        failure_counts.append(
            quality.count_rule_failures(events, rules).select(
                lit(name).alias("source"), "*"
            )
        )
    return union_by_name(failure_counts)
