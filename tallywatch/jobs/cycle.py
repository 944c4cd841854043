"""Run all scheduled jobs as a single deployment against catalog tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywatch.functions.frames import union_by_name
from tallywatch.jobs.alerts import run_alerts
from tallywatch.jobs.mart import load_yesterday
from tallywatch.jobs.reports import feed_report, messenger_report
from tallywatch.operators.kpis import build_trend_series
from tallywatch.sources.inputs import Source
from tallywatch.sources.schemas import FEED, MART, MESSAGES, TIME


def daily_cycle(
    spark: SparkSession,
    feed_table: str,
    message_table: str,
    mart_table: str,
    target: str,
    run_time: datetime,
    adapt: bool = False,
    destination: str | None = None,
) -> DataFrame:
    """Load yesterday's data into a catalog table, then send both reports and any alerts.

    The mart is created if it does not exist. Every step is idempotent, so an interrupted cycle can
    be rerun. Returns each ``job``'s values by ``metric`` and ``ts`` (day or bucket).
    """
    tables = Source(
        names={
            FEED.name: feed_table,
            MESSAGES.name: message_table,
            MART.name: mart_table,
        },
        adapt=adapt,
    )
    load_yesterday(spark, tables, tables, run_time)
    reports = (
        job(spark, tables, target, run_time, destination)
        for job in (feed_report, messenger_report)
    )
    daily_df = build_trend_series(*reports).filter(col("metric") != "srr")
    daily_df = daily_df.select(
        col("report").alias("job"),
        "metric",
        col("date").cast(TIME).alias("ts"),
        "value",
    )
    alert_results = run_alerts(spark, tables, target, run_time, destination=destination)
    return union_by_name(
        [
            daily_df,
            alert_results.select(lit("alerts").alias("job"), "metric", "ts", "value"),
        ]
    )
