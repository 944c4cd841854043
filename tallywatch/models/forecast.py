"""Traffic forecasting from a daily seasonal profile, scaled for weekdays and weekends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
    to_date,
    weekday,
    when,
)

from tallywatch.functions.clock import BUCKETS_PER_DAY, bucket_of_day
from tallywatch.functions.measures import ratio
from tallywatch.functions.periods import Period
from tallywatch.operators.buckets import (
    COUNT_METRICS,
    unpivot_metrics,
    compute_filled_bucket_counts,
)
from tallywatch.sources.scratch import materialize

NEIGHBOUR_BUCKETS = 2


def daily_profile(series: DataFrame) -> DataFrame:
    """Compute the median (``typical``) per metric and 15-minute bucket of the day (``quarter``).

    The median is robust to incidents, and including neighbouring buckets smooths the profile.
    """
    shifted = series.withColumn(
        "shift", explode(sequence(lit(-NEIGHBOUR_BUCKETS), lit(NEIGHBOUR_BUCKETS)))
    )
    bucket_index = pmod(bucket_of_day("ts") + col("shift"), lit(BUCKETS_PER_DAY))
    return shifted.groupBy("metric", bucket_index.alias("quarter")).agg(
        median("value").alias("typical")
    )


def forecast_traffic(
    feed: DataFrame, messages: DataFrame, training_period: Period, horizon: Period
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` value of each count metric for every bucket in ``horizon``."""
    counts = materialize(
        compute_filled_bucket_counts(
            feed, messages, Period(training_period.start, horizon.end)
        )
    )
    series = unpivot_metrics(counts, metrics=COUNT_METRICS).withColumn(
        "is_weekend", weekday(to_date("ts")) >= 5
    )
    history = series.filter(training_period.holds("ts"))

    is_weekend = col("is_weekend")
    day_total = col("day_total")
    day_factors = (
        history.groupBy("metric", to_date("ts"), is_weekend)
        .agg(F.sum("value").alias("day_total"))
        .groupBy("metric")
        .agg(
            ratio(median(when(is_weekend, day_total)), median(day_total)).alias(
                "weekend_factor"
            ),
            ratio(median(when(~is_weekend, day_total)), median(day_total)).alias(
                "weekday_factor"
            ),
        )
    )
    factor = when(is_weekend, col("weekend_factor")).otherwise(col("weekday_factor"))
    return (
        series.filter(horizon.holds("ts"))
        .withColumn("quarter", bucket_of_day("ts"))
        .join(daily_profile(history), ["metric", "quarter"], "left")
        .join(day_factors, "metric")
        .select(
            "metric",
            "ts",
            col("value").cast("bigint").alias("actual"),
            coalesce(col("typical") * factor, "typical", lit(0.0)).alias("forecast"),
        )
    )
