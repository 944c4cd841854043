"""Daily report jobs. Each report writes its series to a run-date partition and sends one summary card."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywatch.functions.frames import materialize_as_literal
from tallywatch.functions.periods import Period
from tallywatch.functions.texts import (
    FEED_CARD,
    MESSENGER_CARD,
    feed_card_text,
    messenger_card_text,
)
from tallywatch.jobs.mart import backfill
from tallywatch.operators import kpis
from tallywatch.operators.hindsight import replay_report_runs, get_started_runs
from tallywatch.sources.inputs import SourceLike, read_feed, read_input
from tallywatch.sources.outbox import Outbox
from tallywatch.sources.schemas import JOB_RUNS, MART
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import write_partition

REPORT_DAYS = 7


def feed_report(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    run_time: datetime,
    destination: str | None = None,
    days: int = REPORT_DAYS,
    template: str = FEED_CARD,
) -> DataFrame:
    """Report feed KPIs for the last complete days and send a card for the latest day with data."""
    daily_kpis = kpis.compute_feed_kpis(
        read_feed(spark, source, Period.days_before(run_time, days))
    )
    series = write_partition(
        kpis.with_feed_card(materialize_as_literal(daily_kpis)),
        f"{target}/feed_report",
        run_date=run_time.date(),
    )
    _send_feed_cards(
        Outbox(spark, target), series.filter("is_card"), lit(destination), template
    )
    return series


def messenger_report(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    run_time: datetime,
    destination: str | None = None,
    days: int = REPORT_DAYS,
    mart_folder: str | None = None,
    template: str = MESSENGER_CARD,
) -> DataFrame:
    """Report messenger totals from the mart and send a card comparing them with feed user counts.

    The mart is read from ``mart_folder``, which defaults to ``source``. If the mart is stale, the card
    covers its latest available day.
    """
    period = Period.days_before(run_time, days)
    totals = kpis.compute_messenger_kpis(
        read_input(spark, mart_folder or source, MART), period.first_day
    )
    daily_kpis = kpis.with_feed_users(
        totals, kpis.compute_feed_kpis(read_feed(spark, source, period))
    )
    series = write_partition(
        kpis.with_messenger_card(materialize_as_literal(daily_kpis)),
        f"{target}/messenger_report",
        run_date=run_time.date(),
    )
    Outbox(spark, target).send(
        series.filter("is_card"),
        destination=lit(destination),
        kind="report",
        subject=lit("messenger"),
        ts="event_date",
        text=messenger_card_text(template),
    )
    return series


def load_and_chart(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    run_time: datetime,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Load the last complete days into the mart, then publish the trend series of both reports."""
    period = Period.days_before(run_time, days)
    mart = backfill(spark, source, target, period.first_day, period.last_day)
    trends = kpis.build_trend_series(
        kpis.compute_feed_kpis(read_feed(spark, source, period)),
        kpis.compute_messenger_kpis(
            mart.filter(col("event_date") <= period.last_day), period.first_day
        ),
    )
    return write_partition(trends, f"{target}/report_trends", run_date=run_time.date())


def replay_reports(spark: SparkSession, source: SourceLike, target: str) -> DataFrame:
    """Replay the logged report runs on the events available as of each run, and send their cards."""
    runs = get_started_runs(read_input(spark, source, JOB_RUNS), "report")
    cards = materialize(replay_report_runs(read_feed(spark, source), runs, REPORT_DAYS))
    _send_feed_cards(Outbox(spark, target), cards, col("destination"), FEED_CARD)
    return cards.withColumn("text", feed_card_text())


def _send_feed_cards(
    outbox: Outbox, cards: DataFrame, destination: Column, template: str
) -> None:
    text = feed_card_text(template)
    outbox.send(
        cards,
        destination=destination,
        kind="report",
        subject=lit("feed"),
        ts="date",
        text=text,
    )
