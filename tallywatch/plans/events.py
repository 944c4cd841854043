"""Queries for event ingestion, cleaning, auditing and per-user state. Writes go to scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.jobs.ingest import compact_feed, ingest_exports, profile_quality
from tallywatch.jobs.profiles import update_profiles
from tallywatch.operators import profiles, quality
from tallywatch.operators.arrivals import compute_arrival_cutoffs
from tallywatch.plans.schedule import AFTERNOON_RUN
from tallywatch.sources.inputs import read_events, read_feed
from tallywatch.sources.scratch import new_scratch_path


def export_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Parse each export line into a typed event or a quarantined record with its rejection reason."""
    return ingest_exports(spark, source, new_scratch_path(spark, "ingest"))


def feed_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate feed events and rewrite them partitioned by day."""
    return compact_feed(spark, source, new_scratch_path(spark, "compacted"))


def event_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count validation failures per source, arrival date and rule, and quarantine the invalid rows."""
    return profile_quality(spark, source, new_scratch_path(spark, "quality"))


def late_arrival_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each day's events that arrived after the alert, report and mart load cutoffs."""
    return quality.count_late_arrivals(*read_events(spark, source))


def approx_arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate hourly quantiles of the delay between event time and ingestion time."""
    return quality.estimate_delay_quantiles(*read_events(spark, source))


def user_profile_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert user profiles from all events in three incremental batches and return the final table."""
    target_path = new_scratch_path(spark, "profiles")
    *earlier_cutoffs, final_cutoff = compute_arrival_cutoffs(
        read_events(spark, source), increments=3
    ) or [AFTERNOON_RUN]
    for run_time in earlier_cutoffs:
        update_profiles(spark, source, target_path, run_time)
    return update_profiles(spark, source, target_path, final_cutoff)


def user_attribute_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's OS, gender and age."""
    return profiles.build_attribute_versions(read_feed(spark, source))
