"""Mart jobs: daily load, date-range backfill and reprocessing of late-arriving events."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallywatch.functions.clock import DAY, ingested_between, time_literal
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.periods import Period, start_of_day
from tallywatch.operators.activity import Population
from tallywatch.operators.mart import build_mart_rows
from tallywatch.sources.inputs import SourceLike, read_arrivals, read_days, read_events
from tallywatch.sources.mart import open_mart
from tallywatch.sources.progress import Progress
from tallywatch.sources.schemas import FEED, MESSAGES
from tallywatch.sources.tables import collect_distinct_dates


def load_yesterday(
    spark: SparkSession,
    source: SourceLike,
    target: SourceLike,
    run_time: datetime,
    population: Population = Population.EVERYONE,
    estimate: bool = False,
    append: bool = False,
) -> DataFrame:
    """Load the day before the run into the mart.

    The day is overwritten, so retries are idempotent. With ``append`` its rows are appended to the
    existing data, and a retry duplicates them. Returns the whole mart.
    """
    yesterday = Period.days_before(run_time, 1)
    if not append:
        return backfill(
            spark,
            source,
            target,
            yesterday.first_day,
            yesterday.last_day,
            population,
            estimate,
        )
    rows = build_mart_rows(
        *read_events(spark, source, yesterday), population=population, estimate=estimate
    )
    mart = open_mart(spark, target)
    mart.append(rows)
    return mart.read()


def backfill(
    spark: SparkSession,
    source: SourceLike,
    target: SourceLike,
    first_day: date,
    last_day: date,
    population: Population = Population.EVERYONE,
    estimate: bool = False,
) -> DataFrame:
    """Reload a range of days into the mart in one pass.

    All existing rows in the range are deleted, even for days with no events. Returns the whole mart.
    """
    period = Period.of_days(first_day, last_day)
    rows = build_mart_rows(
        *read_events(spark, source, period), population=population, estimate=estimate
    )
    mart = open_mart(spark, target)
    mart.replace_days(rows, period.days)
    return mart.read()


def refresh_late_days(
    spark: SparkSession, source: SourceLike, target: SourceLike, run_time: datetime
) -> DataFrame:
    """Recompute the complete days that have received new events since the last run.

    The first run looks back 24 hours. Events that arrived after ``run_time`` are left for the next
    run, so the result does not depend on the actual execution time. Returns the whole mart.
    """
    mart = open_mart(spark, target)
    progress = Progress(spark, target, "mart")
    _, last_run = progress.position()
    if last_run is not None and last_run >= run_time:
        return mart.read()

    pending_dfs = [*read_arrivals(spark, source, last_run or run_time - DAY, run_time)]
    if last_run is not None and last_run < start_of_day(run_time):
        # The last run skipped these events because their day was not complete yet.
        pending_dfs += read_events(
            spark, source, Period(start_of_day(last_run), start_of_day(run_time))
        )
    has_arrived = ingested_between(None, run_time)
    new_events = union_by_name(pending_dfs).filter(
        has_arrived & (col("time") < time_literal(start_of_day(run_time)))
    )
    affected_days = collect_distinct_dates(
        new_events.select(to_date("time").alias("event_date"))
    )
    if affected_days:
        feed, messages = (
            read_days(spark, source, table, affected_days) for table in (FEED, MESSAGES)
        )
        mart.upsert_days(
            build_mart_rows(feed.filter(has_arrived), messages.filter(has_arrived))
        )
    progress.record(run_time)
    return mart.read()
