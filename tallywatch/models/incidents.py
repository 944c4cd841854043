"""Detector tuning and supervised bucket scoring, using the incident log as labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    percentile,
    row_number,
    sqrt,
)

from tallywatch.functions.clock import bucket_of_day
from tallywatch.functions.frames import repartition_by_keys, union_by_name
from tallywatch.functions.measures import ratio
from tallywatch.functions.periods import Period
from tallywatch.models.forecast import daily_profile
from tallywatch.models.logistic import fit_logistic
from tallywatch.operators.buckets import (
    COUNT_METRICS,
    unpivot_metrics,
    compute_filled_bucket_counts,
)
from tallywatch.operators.detector import IqrDetector
from tallywatch.operators.incidents import with_labels
from tallywatch.sources.scratch import materialize

FENCE_FACTORS = (1.5, 2.0, 3.0, 4.0, 6.0)
HISTORY_LENGTHS = (5, 9, 13)

# Window frame for the rolling baseline: four hours, lagged so that a new incident does not affect it.
RECENT_ROWS = (-18, -3)


def evaluate_detector_settings(
    counts: DataFrame,
    incidents: DataFrame,
    iqr_factors: Sequence[float] = FENCE_FACTORS,
    history_lengths: Sequence[int] = HISTORY_LENGTHS,
) -> DataFrame:
    """Grid search the detector's IQR factor ``a`` and history length ``n``, scored by bucket-level F1."""
    a = explode(lit(list(iqr_factors)))
    n = explode(lit(list(history_lengths)))
    labelled = materialize(with_labels(counts, incidents))
    series = repartition_by_keys(
        unpivot_metrics(labelled, ["label"]).withColumn("a", a), "a", "metric"
    )
    detections = [
        IqrDetector(col("a"), length)
        .judge(series, ["a", "metric"])
        .withColumn("n", lit(length))
        for length in history_lengths
    ]
    param_grid = (
        counts.sparkSession.range(1, numPartitions=1)
        .withColumn("a", a)
        .withColumn("n", n)
    )

    is_alert = col("is_alert")
    is_incident = col("label") == 1
    f1_numerator = 2 * col("tp")
    return (
        union_by_name([*detections, param_grid])
        .groupBy("a", "n", "ts", "label")
        .agg(F.max(is_alert).alias("is_alert"))
        .groupBy("a", "n")
        .agg(
            count_if(is_alert & is_incident).alias("tp"),
            count_if(is_alert & ~is_incident).alias("fp"),
            count_if(~is_alert & is_incident).alias("fn"),
        )
        .withColumn(
            "f1",
            coalesce(
                ratio(f1_numerator, f1_numerator + col("fp") + col("fn")), lit(0.0)
            ),
        )
        .withColumn(
            "is_best", row_number().over(Window.orderBy(desc("f1"), "a", "n")) == 1
        )
    )


def score_buckets(
    feed: DataFrame,
    messages: DataFrame,
    incidents: DataFrame,
    training_period: Period,
    scoring_period: Period,
) -> DataFrame:
    """Return the ``label`` and predicted incident ``score`` of each bucket in ``scoring_period``.

    Features measure how far each count, and likes relative to views, deviate from the daily profile
    and rolling baseline, both in the current bucket and averaged with the previous one. No feature
    uses future data.
    """
    counts = materialize(
        compute_filled_bucket_counts(
            feed, messages, Period(training_period.start, scoring_period.end)
        )
    )
    features_df = _compute_residuals(counts, training_period).select(
        "ts", *_feature_columns()
    )
    examples = materialize(with_labels(features_df, incidents))
    features = [col(name) for name in features_df.columns[1:]]
    score = fit_logistic(
        examples.filter(training_period.holds("ts")), "label", features, penalty=0.02
    )
    return examples.filter(scoring_period.holds("ts")).select(
        "ts", "label", score.alias("score")
    )


def _feature_columns() -> list[Column]:
    """Split each residual into positive and negative features, log-scaled so that one spike does not dominate."""
    like_rate = coalesce(ratio("likes_typical", "views_typical"), lit(0.0))
    features = [log1p("users_feed_typical").alias("busyness")]
    for span in ("now", "lasting"):
        residuals = {metric: col(f"{metric}_{span}") for metric in COUNT_METRICS}
        residuals["ctr"] = residuals["likes"] - sqrt(like_rate) * residuals["views"]
        features += [
            log1p(greatest(sign * residual, lit(0.0)) ** 2).alias(
                f"{metric}_{direction}_{span}"
            )
            for metric, residual in residuals.items()
            for direction, sign in (("rise", 1), ("fall", -1))
        ]
    return features


def _compute_residuals(counts: DataFrame, training_period: Period) -> DataFrame:
    """Compute each metric's ``typical`` value, residual (``now``) and smoothed residual (``lasting``) per bucket."""
    series = unpivot_metrics(counts, metrics=COUNT_METRICS)
    metric_window = Window.partitionBy("metric").orderBy("ts")
    rolling_median = percentile("excess", 0.5).over(
        metric_window.rowsBetween(*RECENT_ROWS)
    )
    return (
        series.withColumn("quarter", bucket_of_day("ts"))
        .join(
            daily_profile(series.filter(training_period.holds("ts"))),
            ["metric", "quarter"],
            "left",
        )
        .fillna({"typical": 0.0})
        .withColumn(
            "excess",
            _anscombe_transform(col("value")) - _anscombe_transform(col("typical")),
        )
        .withColumn("now", col("excess") - coalesce(rolling_median, lit(0.0)))
        .withColumn("lasting", avg("now").over(metric_window.rowsBetween(-1, 0)))
        .groupBy("ts")
        .pivot("metric", list(COUNT_METRICS))
        .agg(*[F.max(name).alias(name) for name in ("typical", "now", "lasting")])
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform to stabilize the variance of counts across low and peak traffic."""
    return sqrt(count + 3 / 8)
