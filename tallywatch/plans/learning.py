"""Queries for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models import behaviour, churn, forecast, incidents, likes, senders
from tallywatch.operators.buckets import compute_bucket_counts
from tallywatch.plans.schedule import (
    BEFORE_LAST_WEEK,
    COMPLETE_DAYS,
    INCIDENT_SCORING,
    INCIDENT_TRAINING,
    LAST_WEEK,
)
from tallywatch.sources.inputs import read_events, read_feed, read_input
from tallywatch.sources.schemas import INCIDENTS


def detector_tuning(spark: SparkSession, source: str) -> DataFrame:
    """Run a grid search over detector settings, scoring each against the logged incidents."""
    bucket_counts = compute_bucket_counts(*read_events(spark, source))
    return incidents.evaluate_detector_settings(
        bucket_counts, read_input(spark, source, INCIDENTS)
    )


def incident_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Predict each recent bucket's incident probability with a model trained on earlier incidents."""
    incident_log = read_input(spark, source, INCIDENTS)
    return incidents.score_buckets(
        *read_events(spark, source), incident_log, INCIDENT_TRAINING, INCIDENT_SCORING
    )


def bucket_traffic_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the last week's 15-minute traffic from earlier weeks and return it with the actuals."""
    return forecast.forecast_traffic(
        *read_events(spark, source, COMPLETE_DAYS), BEFORE_LAST_WEEK, LAST_WEEK
    )


def churn_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Return each feed user's churn probability and actual outcome (no activity in the last week)."""
    return churn.predict_churn(*read_events(spark, source), LAST_WEEK.first_day)


def like_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Return the like probability and actual outcome for each post first viewed since last week began."""
    return likes.predict_likes(read_feed(spark, source), LAST_WEEK.start)


def user_behaviour_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into five behaviour segments."""
    return behaviour.behaviour_segments(*read_events(spark, source))


def unusual_sender_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each sender's anomaly score and identify the messaging behaviour that drives it."""
    return senders.score_senders(*read_events(spark, source))
