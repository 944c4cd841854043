"""KPIs for the daily feed and messenger reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, to_date, when

from tallywatch.functions.clock import date_literal
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import action_counts, percent, ratio, totals
from tallywatch.sources.schemas import MESSAGE_MEASURES

FEED_KPIS = ("views", "likes", "ctr", "dau")
MESSENGER_KPIS = (*MESSAGE_MEASURES, "srr")


def compute_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute views, likes, click-through rate and exact active users per ``date``."""
    return (
        feed.groupBy(to_date("time").alias("date"))
        .agg(*action_counts(), count_distinct("user_id").alias("dau"))
        .withColumn("ctr", ratio("likes", "views"))
        .select("date", *FEED_KPIS)
    )


def compute_messenger_kpis(
    mart: DataFrame, since: date, dimension: str | None = "os"
) -> DataFrame:
    """Compute daily message totals and the sender-to-receiver ratio ``srr`` from the mart.

    The mart stores each measure once per dimension, so filtering to one dimension gives the true totals.
    ``dimension=None`` sums across all dimensions, which overcounts but matches older reports.
    """
    filtered = mart.filter(col("event_date") >= date_literal(since))
    if dimension is not None:
        filtered = filtered.filter(col("dimension") == dimension)
    daily = filtered.groupBy("event_date").agg(*totals(MESSAGE_MEASURES))
    return daily.withColumn("srr", ratio("users_sent", "users_received"))


def _is_latest(date_col: str, candidates: DataFrame) -> Column:
    return col(date_col).eqNullSafe(candidates.agg(F.max(date_col)).scalar())


def with_feed_card(kpis: DataFrame) -> DataFrame:
    """Flag the latest row of :func:`compute_feed_kpis` as the KPI card and add its CTR as a percentage."""
    flagged = kpis.withColumn("is_card", _is_latest("date", kpis))
    return flagged.withColumn("ctr_pct", when(col("is_card"), percent("ctr")))


def with_feed_users(messenger_kpis: DataFrame, feed_kpis: DataFrame) -> DataFrame:
    """Left join the feed's ``dau`` to the messenger KPIs, leaving it null on dates without feed data."""
    return messenger_kpis.join(
        feed_kpis.select(col("date").alias("event_date"), "dau"), "event_date", "left"
    )


def with_messenger_card(kpis: DataFrame) -> DataFrame:
    """Flag the latest row of :func:`with_feed_users` with a non-null ``dau`` as the KPI card.

    The mart counts sender-receiver pairs, so the card's percentages of active users can exceed 100.
    """
    shares = {
        "sent_pct": ratio("users_sent", "dau"),
        "received_pct": ratio("users_received", "dau"),
        "srr_pct": col("srr"),
    }
    flagged = kpis.withColumn(
        "is_card", _is_latest("event_date", kpis.filter(col("dau").isNotNull()))
    )
    return flagged.withColumns(
        {name: when(col("is_card"), percent(s)) for name, s in shares.items()}
    )


def build_trend_series(feed_kpis: DataFrame, messenger_kpis: DataFrame) -> DataFrame:
    """Unpivot the KPIs of both reports for charting, adding the min and max of each series."""

    def unpivot_kpis(
        report: str, kpis: DataFrame, date_col: str, metrics: Sequence[str]
    ) -> DataFrame:
        values = [col(metric).cast("double") for metric in metrics]
        wide = kpis.select(
            lit(report).alias("report"), col(date_col).alias("date"), *values
        )
        return wide.unpivot(["report", "date"], list(metrics), "metric", "value")

    series_window = Window.partitionBy("report", "metric")
    points = union_by_name(
        [
            unpivot_kpis("feed", feed_kpis, "date", FEED_KPIS),
            unpivot_kpis("messenger", messenger_kpis, "event_date", MESSENGER_KPIS),
        ]
    )
    return points.select(
        "report",
        "metric",
        "date",
        "value",
        F.min("value").over(series_window).alias("series_min"),
        F.max("value").over(series_window).alias("series_max"),
    )
