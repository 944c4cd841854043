"""Persist audience sketches to estimate distinct users over any date range without rescanning events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.periods import Period
from tallywatch.operators.sketches import estimate_audience, build_audience_sketches
from tallywatch.sources.inputs import SourceLike, read_feed
from tallywatch.sources.tables import DayTable


def sketch_audience(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    run_time: datetime | None = None,
    days: int = 1,
) -> DataFrame:
    """Upsert a sketch of distinct users for each segment and day.

    Processes the last ``days`` complete days if ``run_time`` is given, otherwise the full history.
    Returns daily and weekly estimates from all stored sketches.
    """
    period = None if run_time is None else Period.days_before(run_time, days)
    sketches = build_audience_sketches(read_feed(spark, source, period))
    table = DayTable(spark, f"{target}/audience_sketches", sketches.schema, "date")
    table.upsert_days(sketches)
    return estimate_audience(table.read())
