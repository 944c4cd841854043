"""Tests for ML queries: holdout accuracy, absence of look-ahead leakage, and determinism."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallywatch.functions.clock import time_literal
from tallywatch.models import behaviour, churn, forecast, incidents, likes, senders
from tallywatch.operators.buckets import compute_filled_bucket_counts
from tallywatch.plans import learning
from tallywatch.plans.schedule import (
    BEFORE_LAST_WEEK,
    INCIDENT_SCORING,
    INCIDENT_TRAINING,
    LAST_WEEK,
)
from tallywatch.sources.inputs import read_events, read_feed, read_input
from tallywatch.sources.schemas import FEED, INCIDENTS, MESSAGES
from tests.builders import MINUTE, make_action, parse_time, make_df, make_message
from tests.comparison import assert_rows


def table(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_repartitioned_history(spark, source, cutoff):
    is_before_cutoff = col("time") < time_literal(cutoff)
    return [
        events_df.where(is_before_cutoff).repartition(3)
        for events_df in read_events(spark, source)
    ]


def test_incident_scores_rank_held_out_incidents_without_leakage(spark, sample_source):
    scores_df = learning.incident_classifier(spark, sample_source)
    scores_pdf = table(scores_df)
    assert compute_roc_auc(scores_pdf.label, scores_pdf.score) > 0.85

    cutoff = parse_time("2024-01-24 12:00")
    train_incidents_df = read_input(spark, sample_source, INCIDENTS).where(
        INCIDENT_TRAINING.holds("started_at")
    )
    history_dfs = read_repartitioned_history(spark, sample_source, cutoff)
    point_in_time_df = incidents.score_buckets(
        *history_dfs, train_incidents_df, INCIDENT_TRAINING, INCIDENT_SCORING
    )
    is_before_cutoff = col("ts") < time_literal(cutoff)
    assert_rows(
        point_in_time_df.where(is_before_cutoff).drop("label"),
        scores_df.where(is_before_cutoff).drop("label").collect(),
    )


def test_forecast_outperforms_training_mean_without_leakage(spark, sample_source):
    forecasts_df = learning.bucket_traffic_forecast(spark, sample_source)
    train_pdf = table(
        compute_filled_bucket_counts(
            *read_events(spark, sample_source), BEFORE_LAST_WEEK
        )
    )
    for metric, metric_pdf in table(forecasts_df).groupby("metric"):
        baseline_mae = (metric_pdf.actual - train_pdf[metric].mean()).abs().mean()
        assert (
            metric_pdf.actual - metric_pdf.forecast
        ).abs().mean() < 0.9 * baseline_mae

    history_dfs = read_repartitioned_history(spark, sample_source, LAST_WEEK.start)
    point_in_time_df = forecast.forecast_traffic(
        *history_dfs, BEFORE_LAST_WEEK, LAST_WEEK
    )
    assert_rows(point_in_time_df.drop("actual"), forecasts_df.drop("actual").collect())


def test_churn_predictions_are_accurate_and_calibrated_without_leakage(
    spark, sample_source
):
    predictions_df = learning.churn_prediction(spark, sample_source)
    predictions_pdf = table(predictions_df)
    assert compute_roc_auc(predictions_pdf.churned, predictions_pdf.probability) > 0.85
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.churned.mean(), abs=0.05
    )

    point_in_time_df = churn.predict_churn(
        *read_repartitioned_history(spark, sample_source, LAST_WEEK.start),
        LAST_WEEK.first_day
    )
    assert_rows(
        point_in_time_df.drop("churned"), predictions_df.drop("churned").collect()
    )


def test_churn_labels_existing_feed_users_by_next_week_activity(spark):
    event_times_by_user = {
        1: ["2024-01-09 23:59:59", "2024-01-10"],
        2: ["1970-01-01", "2024-01-17"],
        3: ["2024-01-01", "2024-01-16 23:59:59"],
        4: ["2024-01-10"],
        None: ["2024-01-01"],
    }
    feed_rows = [
        make_action(user, time, None)
        for user, times in event_times_by_user.items()
        for time in times
    ]
    messages_df = make_df(
        spark,
        MESSAGES.schema,
        [make_message(2, 1, "2024-01-12"), make_message(5, 1, "2024-01-01")],
    )
    predictions_df = churn.predict_churn(
        make_df(spark, FEED.schema, feed_rows), messages_df, date(2024, 1, 10)
    )
    assert_rows(predictions_df.drop("probability"), [(1, 0), (2, 1), (3, 0)])


def test_like_predictions_are_accurate_and_calibrated_without_leakage(
    spark, sample_source
):
    predictions_df = learning.like_propensity(spark, sample_source)
    predictions_pdf = table(predictions_df)
    assert compute_roc_auc(predictions_pdf.liked, predictions_pdf.probability) > 0.65
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.liked.mean(), abs=0.05
    )

    is_history_or_view = (col("time") < time_literal(LAST_WEEK.start)) | (
        col("action") == "view"
    )
    observed_df = (
        read_feed(spark, sample_source).where(is_history_or_view).repartition(3)
    )
    point_in_time_df = likes.predict_likes(observed_df, LAST_WEEK.start)
    assert_rows(point_in_time_df.drop("liked"), predictions_df.drop("liked").collect())


def test_like_predictions_cover_pairs_first_viewed_at_or_after_cutoff(spark):
    feed_rows = [
        make_action(1, "2024-01-09 23:59:59"),
        make_action(1, "2024-01-11"),
        make_action(2, "2024-01-10", os=None, gender=None, age=None),
        make_action(2, "1970-01-01", "like"),
        make_action(3, "2036-02-07", post=2),
        make_action(4, "2024-01-11", "like"),
        make_action(5, "2024-01-11", post=None),
        make_action(None, "2024-01-11"),
    ]
    predictions_df = likes.predict_likes(
        make_df(spark, FEED.schema, feed_rows * 2), parse_time("2024-01-10")
    )
    assert_rows(predictions_df.drop("probability"), [(2, 1, 1), (3, 2, 0)])


@pytest.mark.parametrize(
    "query",
    [learning.incident_classifier, learning.churn_prediction, learning.like_propensity],
)
def test_edge_case_rows_produce_valid_probabilities(spark, awkward_source, query):
    rows = query(spark, awkward_source).collect()
    assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_edge_case_rows_produce_valid_forecasts_and_sender_scores(
    spark, awkward_source
):
    forecasts = table(learning.bucket_traffic_forecast(spark, awkward_source)).forecast
    scores = table(learning.unusual_sender_scores(spark, awkward_source)).score
    for values in (forecasts, scores):
        assert len(values) and values.between(0, np.inf, inclusive="left").all()


def test_segments_are_compact_and_deterministic(spark, sample_source):
    segments_df = learning.user_behaviour_segments(spark, sample_source)
    segments_pdf = table(segments_df)
    features = np.log1p(
        segments_pdf[
            ["views", "likes", "messages_sent", "messages_received"]
        ].to_numpy()
    )
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() < 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()

    repartitioned_dfs = [
        events_df.repartition(3) for events_df in read_events(spark, sample_source)
    ]
    assert_rows(behaviour.behaviour_segments(*repartitioned_dfs), segments_df.collect())


@pytest.mark.parametrize("sent", [[1, 1, 2], [1, 1, 300, 301, 302]])
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, sent):
    message_rows = [
        make_message(user, -1, "2024-01-01")
        for user, count in enumerate(sent)
        for _ in range(count)
    ]
    feed_df = make_df(spark, FEED.schema, [make_action(None, "2024-01-01")])
    segments_pdf = table(
        behaviour.behaviour_segments(
            feed_df, make_df(spark, MESSAGES.schema, message_rows)
        )
    )
    assert sorted(segments_pdf.segment.unique()) == list(range(len(set(sent)) + 1))
    assert (segments_pdf.groupby("messages_sent").segment.nunique() == 1).all()


def test_flags_multiple_spammers_as_outliers(spark):
    rng = random.Random(0)
    start = parse_time("2024-01-01")
    normal_users = range(300)
    spammers = range(1000, 1006)
    message_rows = [
        make_message(None, 1, start),
        make_message(1, None, start),
        make_message(2, 2, start),
    ]
    for user in normal_users:
        for _ in range(rng.randint(2, 25)):
            receiver = (user + rng.choice([-2, -1, 1, 2])) % len(normal_users)
            message_rows.append(
                make_message(user, receiver, start + rng.randrange(3000) * MINUTE)
            )
    message_rows += [
        make_message(spammer, user, start)
        for spammer in spammers
        for user in rng.sample(normal_users, 150)
    ]
    feed_rows = [
        make_action(user, start)
        for user in normal_users
        for _ in range(rng.randrange(9))
    ]

    scores_df = senders.score_senders(
        make_df(spark, FEED.schema, feed_rows),
        make_df(spark, MESSAGES.schema, message_rows),
    )
    assert scores_df.count() == len(normal_users) + len(spammers)
    assert_rows(
        scores_df.where("is_unusual").select("user_id"),
        [(spammer,) for spammer in spammers],
    )
