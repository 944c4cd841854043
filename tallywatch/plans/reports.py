"""Queries for the morning reports. Queries that write use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.jobs.reports import (
    feed_report,
    load_and_chart,
    messenger_report,
    replay_reports,
)
from tallywatch.operators import kpis
from tallywatch.plans.schedule import AFTERNOON_RUN, LAST_WEEK, REPORT_RUN
from tallywatch.sources.inputs import read_feed, read_input
from tallywatch.sources.schemas import MART
from tallywatch.sources.scratch import new_scratch_path


def daily_feed_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute a week of feed KPIs and send the latest day's summary card to the outbox."""
    return feed_report(spark, source, new_scratch_path(spark, "report"), REPORT_RUN)


def daily_messenger_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute a week of messenger totals from the stored mart and send a summary card to the outbox."""
    return messenger_report(
        spark, source, new_scratch_path(spark, "report"), REPORT_RUN
    )


def mart_then_report(spark: SparkSession, source: str) -> DataFrame:
    """Load the reporting week into a new mart and return the reports' nine trend series."""
    return load_and_chart(
        spark, source, new_scratch_path(spark, "report"), AFTERNOON_RUN
    )


def scheduled_report_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Replay each logged report run on the events available at run time and return the delivered feed cards."""
    return replay_reports(spark, source, new_scratch_path(spark, "report"))


def feed_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the feed report's daily KPIs over the full history."""
    return kpis.compute_feed_kpis(read_feed(spark, source))


def messenger_totals_all_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Sum messenger totals across all mart dimensions to match the legacy reports."""
    return kpis.compute_messenger_kpis(
        read_input(spark, source, MART), LAST_WEEK.first_day, dimension=None
    )
