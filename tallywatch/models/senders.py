"""Unsupervised anomaly detection for bot-like senders."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from tallywatch.functions.clock import HOUR, bucket_start
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import has_user, totals
from tallywatch.operators.activity import (
    explode_message_directions,
    message_count_exprs,
)
from tallywatch.sources.scratch import keeps_only_result, materialize

SENDER_FEATURES = (
    "messages_sent",
    "messages_received",
    "receivers",
    "silent_receivers",
    "peak_hour_receivers",
    "feed_actions",
)

# Mahalanobis distances, in standard deviations, above which a sender is excluded from refits or flagged.
TRIM_THRESHOLD = 5.0
OUTLIER_THRESHOLD = 8.0
NUM_REFITS = 2

# Added to each feature's variance so that a constant feature cannot produce an infinite score.
VARIANCE_FLOOR = 0.01
DECIMALS = 6


def build_sender_features(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``SENDER_FEATURES`` for each sender. ``silent_receivers`` counts receivers who never replied."""
    is_contacted = col("other_id").isNotNull() & (col("messages_sent") > 0)
    contact_stats = (
        explode_message_directions(messages)
        .groupBy("user_id", "other_id")
        .agg(*message_count_exprs())
        .withColumn("receivers", is_contacted.cast("int"))
        .withColumn(
            "silent_receivers",
            (is_contacted & (col("messages_received") == 0)).cast("int"),
        )
    )
    hourly_peaks = (
        messages.groupBy("user_id", bucket_start("time", HOUR))
        .agg(count_distinct("receiver_id").alias("receivers"))
        .groupBy("user_id")
        .agg(F.max("receivers").alias("peak_hour_receivers"))
    )
    feed_actions = feed.select("user_id", lit(1).alias("feed_actions"))
    by_user = (
        union_by_name([contact_stats, hourly_peaks, feed_actions])
        .filter(has_user())
        .groupBy("user_id")
    )
    return by_user.agg(*totals(SENDER_FEATURES)).filter(col("messages_sent") > 0)


@keeps_only_result
def score_senders(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each sender's anomaly ``score``, ``is_unusual`` flag, most anomalous feature and feature values.

    The score is the Mahalanobis distance from a Gaussian fitted to the log-transformed features.
    The distribution is refitted with outliers removed so that spammers cannot skew the baseline.
    """
    sender_features = materialize(build_sender_features(feed, messages))
    log_features = sender_features.withColumns(
        {f"log_{name}": log1p(name) for name in SENDER_FEATURES}
    )
    gaussian = _Norm.fit(log_features)
    for _ in range(NUM_REFITS):
        gaussian = _Norm.fit(log_features.filter(gaussian.distance() <= TRIM_THRESHOLD))
    scored = log_features.withColumns(
        {"score": gaussian.distance(), "oddest_trait": gaussian.oddest()}
    )
    is_unusual = (col("score") > OUTLIER_THRESHOLD).alias("is_unusual")
    return scored.select(
        "user_id", "score", is_unusual, "oddest_trait", *SENDER_FEATURES
    )


@dataclass(frozen=True)
class _Norm:
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, log_features: DataFrame) -> "_Norm":
        feature_cols = [f"log_{name}" for name in SENDER_FEATURES]
        means = array(*map(avg, feature_cols))
        products = array(
            *[
                array(*[avg(col(a) * col(b)) for b in feature_cols])
                for a in feature_cols
            ]
        )
        mean, second_moment = (
            np.nan_to_num(np.array(x, float))
            for x in log_features.agg(means, products).first()
        )
        covariance = (
            second_moment
            - np.outer(mean, mean)
            + VARIANCE_FLOOR * np.eye(len(feature_cols))
        )
        return cls(mean.round(DECIMALS), covariance.round(DECIMALS))

    def distance(self) -> Column:
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        deviations = self._offsets()
        whitened = [
            sum(w * x for w, x in zip(row[: i + 1], deviations))
            for i, row in enumerate(whitening_matrix)
        ]
        return sqrt(sum(component**2 for component in whitened))

    def oddest(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = [
            struct(
                F.abs(deviation / stddev).alias("distance"), lit(name).alias("trait")
            )
            for name, deviation, stddev in zip(
                SENDER_FEATURES, self._offsets(), stddevs
            )
        ]
        return greatest(*z_scores)["trait"]

    def _offsets(self) -> list[Column]:
        return [
            col(f"log_{name}") - mean
            for name, mean in zip(SENDER_FEATURES, self.mean.tolist())
        ]
