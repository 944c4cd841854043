"""Incrementally maintain one profile per user as events arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.profiles import finalize_profiles, merge_events
from tallywatch.sources.inputs import SourceLike, read_arrivals
from tallywatch.sources.progress import Progress
from tallywatch.sources.tables import write_partition


def update_profiles(
    spark: SparkSession, source: SourceLike, target: str, run_time: datetime
) -> DataFrame:
    """Merge the events that arrived since the last run, up to the run time, into the profiles.

    Runs alternate between two snapshots: each overwrites the older one and only then records its
    progress. An interrupted run is retried from the newer snapshot and a completed run is skipped, so
    no increment is counted twice. Returns the current profiles.
    """
    table_path = f"{target}/user_profiles"
    progress = Progress(spark, target, "profiles")
    previous_snapshot, (n_runs, last_run) = None, progress.position()
    if last_run is not None:
        previous_snapshot = spark.read.parquet(f"{table_path}/snapshot={n_runs % 2}")
        if last_run >= run_time:
            return finalize_profiles(previous_snapshot)

    merged = merge_events(
        *read_arrivals(spark, source, last_run, run_time), previous_snapshot
    )
    new_snapshot = write_partition(merged, table_path, snapshot=(n_runs + 1) % 2)
    progress.record(run_time)
    return finalize_profiles(new_snapshot)
