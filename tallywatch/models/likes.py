"""Predict the probability that a viewed post is liked."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log, struct, when, xxhash64

from tallywatch.functions.clock import DAY, time_literal
from tallywatch.functions.measures import has_user, is_like, is_view
from tallywatch.models.logistic import fit_logistic
from tallywatch.operators.skew import find_hot_keys, salted_join
from tallywatch.sources.scratch import keeps_only_result, materialize

HISTORY_KEYS = ("user_id", "post_id", "cohort")
HISTORY_DECIMALS = 1
AGE_BAND_YEARS = 10

# Pseudocounts that shrink like rates based on few views towards the prior.
PRIOR_LIKED, PRIOR_PASSED = 4, 16


@keeps_only_result
def predict_likes(
    feed: DataFrame, cutoff: datetime, training_days: int = 7
) -> DataFrame:
    """Return the like probability and outcome for each user-post pair first viewed at or after ``cutoff``.

    Features are the historical log-odds of a like for the user, the post and the user's cohort. The
    model is trained on views from the last ``training_days`` before ``cutoff``, with features computed
    as of the start of that period to prevent target leakage.
    """
    viewed_at = col("viewed_at")
    liked_at = col("liked_at")
    train_start = time_literal(cutoff - training_days * DAY)
    train_end = time_literal(cutoff)
    examples = materialize(
        _with_like_history(materialize(_get_viewed_pairs(feed)), train_start, train_end)
    )

    # Merge examples with equal rounded features into weighted rows, so training does not scale with view count.
    rounded_features = [
        F.round(f"{key}_record", HISTORY_DECIMALS).alias(f"{key}_record")
        for key in HISTORY_KEYS
    ]
    label = when(liked_at < train_end, 1).otherwise(0).alias("liked")
    train_df = materialize(
        examples.filter(viewed_at < train_end).groupBy(label, *rounded_features).count()
    )
    features = [col(f"{key}_record") for key in HISTORY_KEYS]
    return examples.filter(viewed_at >= train_end).select(
        "user_id",
        "post_id",
        liked_at.isNotNull().cast("int").alias("liked"),
        fit_logistic(train_df, "liked", features, penalty=0.001, copies="count").alias(
            "probability"
        ),
    )


def _get_viewed_pairs(feed: DataFrame) -> DataFrame:
    """Return each viewed user-post pair with its first view and like times and the user's cohort at first view."""
    cohort = xxhash64("os", "gender", floor(col("age") / AGE_BAND_YEARS))
    first_view = F.min(
        when(is_view(), struct(col("time").alias("viewed_at"), cohort.alias("cohort")))
    )
    return (
        feed.filter(has_user() & col("post_id").isNotNull() & (is_view() | is_like()))
        .groupBy("user_id", "post_id")
        .agg(
            first_view.alias("view"),
            F.min(when(is_like(), col("time"))).alias("liked_at"),
        )
        .filter(col("view").isNotNull())
        .select("user_id", "post_id", "view.*", "liked_at")
    )


def _with_like_history(
    pairs: DataFrame, train_start: Column, train_end: Column
) -> DataFrame:
    """Return the pairs viewed since ``train_start``, with point-in-time like history features.

    Features are computed as of ``train_start`` for training rows and as of ``train_end`` for later rows.
    """
    viewed_at = col("viewed_at")
    examples = pairs.filter(viewed_at >= train_start)
    for key in HISTORY_KEYS:
        key_stats = pairs.groupBy(key).agg(
            count_if(viewed_at >= train_start).alias("examples"),
            _historical_log_odds(train_start).alias("then"),
            _historical_log_odds(train_end).alias("now"),
        )
        active_key_stats = materialize(key_stats.filter(col("examples") > 0))
        log_odds = when(viewed_at < train_end, col("then")).otherwise(col("now"))
        joined = salted_join(
            examples,
            active_key_stats,
            key,
            find_hot_keys(active_key_stats, key, "examples"),
        )
        examples = joined.select(*examples.columns, log_odds.alias(f"{key}_record"))
    return examples


def _historical_log_odds(as_of: Column) -> Column:
    num_liked = count_if((col("viewed_at") < as_of) & (col("liked_at") < as_of))
    num_not_liked = count_if(col("viewed_at") < as_of) - num_liked
    return log((num_liked + PRIOR_LIKED) / (num_not_liked + PRIOR_PASSED))
