"""Find periods that scheduled jobs missed or processed more than once, and count the affected events."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tallywatch.functions.clock import BUCKET, bucket_start, seconds_between
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.periods import Period
from tallywatch.operators.buckets import build_bucket_grid
from tallywatch.operators.hindsight import get_started_runs

JOB_PERIOD_KEY = ["job_name", "period_start"]


def compute_schedule_coverage(
    events: DataFrame,
    job_runs: DataFrame,
    schedules: Mapping[str, tuple[Period, timedelta]],
) -> DataFrame:
    """Return one row per job and expected period; ``schedules`` maps each job to its time range and interval.

    A run processes the period before the one in which it starts. ``unseen_rows`` counts the period's
    ``events`` ingested after its last run started, or all of them if it had no run.
    """
    expected_periods = union_by_name(
        _get_expected_periods(job_runs, name, *schedule)
        for name, schedule in schedules.items()
    )
    buckets = explode(
        sequence("period_start", col("period_end") - lit(BUCKET), lit(BUCKET))
    )
    # Safe to broadcast: one row per job and 15-minute bucket, regardless of the number of events and runs.
    cutoffs = broadcast(
        expected_periods.select(*JOB_PERIOD_KEY, "last_start", buckets.alias("ts"))
    )
    is_unseen = col("last_start").isNull() | (col("ingested_at") > col("last_start"))
    event_counts = (
        events.select(bucket_start("time").alias("ts"), "ingested_at")
        .join(cutoffs, "ts")
        .groupBy(*JOB_PERIOD_KEY)
        .agg(count("*").alias("event_rows"), count_if(is_unseen).alias("unseen_rows"))
    )
    run_count = col("runs")
    return expected_periods.join(event_counts, JOB_PERIOD_KEY, "left").select(
        *JOB_PERIOD_KEY,
        coalesce(run_count, lit(0)).alias("runs"),
        when(run_count.isNull(), "missed")
        .when(run_count == 1, "once")
        .otherwise("repeated")
        .alias("status"),
        seconds_between("period_end", "first_start").alias("wait_seconds"),
        *[coalesce(name, lit(0)).alias(name) for name in ("event_rows", "unseen_rows")],
    )


def _get_expected_periods(
    job_runs: DataFrame, job_name: str, time_range: Period, interval: timedelta
) -> DataFrame:
    run_stats = (
        get_started_runs(job_runs, job_name)
        .groupBy(bucket_start("started_at", interval).alias("period_end"))
        .agg(
            count("*").alias("runs"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
    )
    periods = build_bucket_grid(job_runs.sparkSession, time_range, interval).select(
        lit(job_name).alias("job_name"),
        col("ts").alias("period_start"),
        (col("ts") + lit(interval)).alias("period_end"),
    )
    return periods.join(run_stats, "period_end", "left")
