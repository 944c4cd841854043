"""Audience and engagement queries."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.measures import has_user
from tallywatch.jobs.audience import sketch_audience
from tallywatch.operators import (
    activity,
    audience,
    engagement,
    funnels,
    inference,
    segments,
    sketches,
)
from tallywatch.sources.inputs import read_events, read_feed, read_messages
from tallywatch.sources.scratch import new_scratch_path


def segment_week_over_week(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly feed KPIs and week-over-week ratios per OS, gender and age."""
    return segments.compute_week_over_week(read_feed(spark, source))


def feed_kpi_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily feed KPIs for every combination of OS, gender and age."""
    return segments.build_kpi_cube(read_feed(spark, source))


def ctr_change_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Decompose the daily change in click-through rate into mix and rate effects per segment."""
    return segments.decompose_ctr_change(read_feed(spark, source))


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each day."""
    return audience.count_rolling_active_users(read_feed(spark, source))


def daily_audience_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily overlap between feed users, senders and receivers."""
    return audience.compute_audience_split(*read_events(spark, source))


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new feed users."""
    return audience.compute_retention(read_feed(spark, source))


def weekly_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, reactivated and churned feed users per week."""
    return audience.compute_growth_accounting(read_feed(spark, source))


def activation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the seven-day funnel (view, like, send, receive) for each daily cohort of first-time viewers."""
    return funnels.compute_activation_funnel(*read_events(spark, source))


def daily_session_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute feed session count, duration and depth per day."""
    return engagement.session_kpis(engagement.sessionize(read_feed(spark, source)))


def like_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Count daily likes with and without a preceding view, and measure the view-to-like delay."""
    return engagement.like_delays(read_feed(spark, source))


def message_reply_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute message reply counts and reply times per day."""
    return engagement.reply_times(read_messages(spark, source))


def top_posts_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most viewed posts per day, with reach and click-through rate."""
    return engagement.get_top_posts(read_feed(spark, source))


def heavy_user_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return users whose action count is a high outlier for the day."""
    return engagement.heavy_users(read_feed(spark, source))


def ctr_segment_test(spark: SparkSession, source: str) -> DataFrame:
    """Run a t-test on the click-through rate of each OS, gender and age segment against the rest."""
    return inference.compute_segment_t_tests(read_feed(spark, source))


def bootstrap_ctr_interval(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily click-through rate with a 95% confidence interval from a user-level bootstrap."""
    return inference.bootstrap_ctr_intervals(read_feed(spark, source))


def approx_correspondents(spark: SparkSession, source: str) -> DataFrame:
    """Count messages and distinct contacts per user and day.

    Approximate counts would suffice, but most users have so few contacts that exact pairs are
    cheaper than one sketch per user.
    """
    measures = ("messages_sent", "messages_received", "users_sent", "users_received")
    activity_df = activity.aggregate_message_activity(
        activity.aggregate_message_pairs(read_messages(spark, source))
    )
    return activity_df.filter(has_user()).select(*activity.USER_DAY_KEY, *measures)


def sketch_weekly_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and trailing-week audience per segment from sketches stored in a new scratch directory."""
    return sketch_audience(spark, source, new_scratch_path(spark, "audience"))


def heavy_hitter_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with at least 1% of feed actions, sent messages or received messages."""
    return sketches.find_heavy_hitter_accounts(*read_events(spark, source))
