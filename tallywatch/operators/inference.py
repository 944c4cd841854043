"""Significance tests and confidence intervals for click-through rate, with users as the unit of analysis."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    to_date,
    var_samp,
    when,
    xxhash64,
)

from tallywatch.functions.frames import repartition_by_keys
from tallywatch.functions.measures import (
    action_counts,
    has_user,
    ratio,
    totals,
    uniform_hash,
)
from tallywatch.functions.segments import DIMENSIONS, SEGMENT_COLUMNS, segment_array
from tallywatch.operators.activity import aggregate_feed_activity
from tallywatch.sources.schemas import FEED_MEASURES
from tallywatch.sources.scratch import materialize

MIN_STANDARD_ERROR = 1e-6
POISSON_ONE_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def compute_segment_t_tests(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute Welch's t-statistic for each segment's mean per-user CTR against the rest of its dimension."""
    user_ctr = ratio("likes", "views")
    units = col("units")
    mean = col("mean_ctr")
    segment_stats = materialize(
        feed.filter(has_user())
        .groupBy("user_id", *dimensions)
        .agg(*action_counts())
        .repartition("user_id")
        .select("user_id", inline(segment_array(dimensions)), *FEED_MEASURES)
        .groupBy("user_id", *SEGMENT_COLUMNS)
        .agg(*totals(FEED_MEASURES))
        .filter(col("views") > 0)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("units"),
            avg(user_ctr).alias("mean_ctr"),
            var_samp(user_ctr).alias("variance"),
            F.sum(user_ctr).alias("rates"),
            F.sum(user_ctr * user_ctr).alias("squares"),
        )
    )
    moments = ("units", "rates", "squares")
    # At most one row per entry of ``dimensions``, and therefore safe to broadcast.
    dimension_totals = segment_stats.groupBy("dimension").agg(
        *[F.sum(m).alias(f"all_{m}") for m in moments]
    )
    other_units, other_sum, other_sum_sq = (col(f"all_{m}") - col(m) for m in moments)
    other_mean = ratio(other_sum, other_units)
    other_variance = ratio(
        greatest(other_sum_sq - other_sum * other_mean, lit(0.0)), other_units - 1
    )
    standard_error = sqrt(col("variance") / units + ratio(other_variance, other_units))
    is_testable = (
        (units >= 2) & (other_units >= 2) & (standard_error >= MIN_STANDARD_ERROR)
    )
    return segment_stats.join(broadcast(dimension_totals), "dimension").select(
        *SEGMENT_COLUMNS,
        units,
        mean,
        other_units.alias("other_units"),
        other_mean.alias("other_mean_ctr"),
        when(is_testable, ratio(mean - other_mean, standard_error)).alias(
            "t_statistic"
        ),
    )


def bootstrap_ctr_intervals(
    feed: DataFrame, replicates: int = 400, confidence: float = 0.95
) -> DataFrame:
    """Compute daily CTR with a bootstrap confidence interval over users with at least one view.

    Uses the Poisson bootstrap: each replicate gives each user a Poisson(1) weight derived from a hash.
    The weighted rows are partially aggregated before the shuffle. Replicate 0 is the observed sample.
    """
    replicate = col("replicate")
    weight = col("taken")
    user_days = aggregate_feed_activity(
        feed.filter(has_user()), (), to_date("time").alias("date")
    ).filter("views > 0")
    replicate_rates = (
        repartition_by_keys(
            user_days.withColumn("seed", xxhash64("date", "user_id")), "seed"
        )
        .withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .withColumn("uniform", uniform_hash("seed", "replicate"))
        .withColumn(
            "taken",
            when(replicate == 0, 1).otherwise(_sample_poisson_weight(col("uniform"))),
        )
        .groupBy("date", "replicate")
        .agg(
            count("*").alias("users"),
            ratio(F.sum(weight * col("likes")), F.sum(weight * col("views"))).alias(
                "rate"
            ),
        )
    )
    tail_probability = (1 - confidence) / 2
    bounds = percentile(
        when(replicate > 0, col("rate")), [tail_probability, 1 - tail_probability]
    )
    return replicate_rates.groupBy("date").agg(
        F.max("users").alias("users"),
        F.max(when(replicate == 0, col("rate"))).alias("ctr"),
        bounds[0].alias("ctr_low"),
        greatest(bounds[0], bounds[1]).alias("ctr_high"),
    )


def _sample_poisson_weight(uniform: Column) -> Column:
    return sum((uniform > threshold).cast("int") for threshold in POISSON_ONE_CDF)
