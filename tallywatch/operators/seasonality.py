"""Daily seasonal baselines, for changes too gradual for the detector's short lookback window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    median,
    percentile,
    row_number,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from tallywatch.functions.clock import (
    BUCKET,
    BUCKETS_PER_DAY,
    bucket_of_day,
    bucket_start,
    time_literal,
)
from tallywatch.functions.frames import repartition_by_keys
from tallywatch.functions.measures import finite_or_null, is_view, ratio, totals
from tallywatch.functions.periods import Period
from tallywatch.functions.segments import DIMENSIONS, SEGMENT_COLUMNS, segment_array

MIN_DRIFT_DURATION = timedelta(hours=2, minutes=30)


def time_of_day_window() -> WindowSpec:
    """Return a window partitioned by metric and time-of-day bucket, with range frames in calendar days."""
    return Window.partitionBy("metric", bucket_of_day("ts")).orderBy(
        unix_date(to_date("ts"))
    )


def with_seasonal_baselines(series: DataFrame) -> DataFrame:
    """Add baselines for the same time of day: a day ago, a week ago and the prior week's median (``usual``)."""
    window = time_of_day_window()
    return (
        series.select("metric", "ts", finite_or_null("value").alias("value"))
        .withColumns(
            {
                "day_ago": F.max("value").over(window.rangeBetween(-1, -1)),
                "week_ago": F.max("value").over(window.rangeBetween(-7, -7)),
                "usual": percentile("value", 0.5).over(window.rangeBetween(-7, -1)),
            }
        )
        .withColumn("ratio", ratio("value", "usual"))
    )


def detect_drifts(
    series: DataFrame,
    slack: float = 0.25,
    share_of_day: float = 0.05,
    least_duration: timedelta = MIN_DRIFT_DURATION,
) -> DataFrame:
    """Detect sustained deviations from the seasonal baseline in a dense count series, using CUSUM.

    Relative deviations from ``usual`` beyond ``slack`` accumulate in each direction, and smaller ones
    reduce the sum. A drift runs from ``first_ts``, where the sum became positive, to ``last_ts``, where it
    peaked at ``excess``. It is detected once the sum exceeds ``share_of_day`` of the baseline daily total.
    Drifts whose buckets span less than ``least_duration`` are treated as bursts and left to the anomaly detector.
    """
    day_window = (
        Window.partitionBy("metric").orderBy("ts").rowsBetween(1 - BUCKETS_PER_DAY, 0)
    )
    daily_baseline = when(
        count("usual").over(day_window) == BUCKETS_PER_DAY,
        F.sum("usual").over(day_window),
    )
    cumulative_window = Window.partitionBy("metric", "direction").orderBy("ts")
    increment = col("sign") * (col("value") - col("usual")) - slack * col("usual")
    # A cumulative sum floored at zero equals the running sum minus its running minimum (capped at zero).
    cusum = col("running") - least(F.min("running").over(cumulative_window), lit(0.0))
    return (
        with_seasonal_baselines(series)
        .withColumn("limit", share_of_day * daily_baseline)
        .filter(col("limit").isNotNull())
        .selectExpr("*", "stack(2, 'rise', 1, 'fall', -1) AS (direction, sign)")
        .withColumn("running", F.sum(increment).over(cumulative_window))
        .withColumn("excess", cusum)
        .withColumn("restarts", count_if(col("excess") == 0).over(cumulative_window))
        .filter(col("excess") > 0)
        .groupBy("metric", "direction", "restarts")
        .agg(
            F.min("ts").alias("first_ts"),
            F.min(when(col("excess") > col("limit"), col("ts"))).alias("detected_ts"),
            F.min(struct(-col("excess"), "ts"))["ts"].alias("last_ts"),
            F.max("excess").alias("excess"),
        )
        .filter(col("detected_ts").isNotNull())
        .filter(col("last_ts") + lit(BUCKET) - col("first_ts") >= least_duration)
        .drop("restarts")
    )


def build_segment_view_grid(
    feed: DataFrame, period: Period, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return zero-filled view counts for every bucket of ``period``, for each segment with any views."""
    view_counts = (
        feed.filter(is_view() & period.holds())
        .groupBy(bucket_start("time").alias("ts"), *dimensions)
        .agg(count("*").alias("views"))
        .select("ts", inline(segment_array(dimensions)), "views")
        .groupBy(*SEGMENT_COLUMNS, "ts")
        .agg(*totals(["views"]))
    )
    # Each non-empty bucket fills the gap after it; the first one also fills the leading gap.
    segment_window = Window.partitionBy(*SEGMENT_COLUMNS).orderBy("ts")
    step = lit(BUCKET)
    fill_start = when(
        row_number().over(segment_window) == 1, time_literal(period.start)
    ).otherwise(col("ts"))
    fill_end = (
        coalesce(lead("ts").over(segment_window), time_literal(period.end)) - step
    )
    grid = (
        repartition_by_keys(view_counts, *SEGMENT_COLUMNS)
        .withColumns({"first": fill_start, "last": fill_end})
        .withColumn("cell", explode(sequence("first", "last", step)))
    )
    views = when(col("cell") == col("ts"), col("views")).otherwise(0)
    return grid.select(*SEGMENT_COLUMNS, col("cell").alias("ts"), views.alias("views"))


def median_polish(
    grid: DataFrame, keys: Sequence[str], value_col: str, iterations: int = 5
) -> DataFrame:
    """Decompose a dense series into a ``baseline`` (day plus time-of-day effects) and a ``residual``.

    Uses Tukey's median polish: each iteration subtracts the median per day, then per time-of-day bucket.
    If the grid is already partitioned by ``keys``, no iteration needs a shuffle.
    """
    residuals = grid.withColumns(
        {
            "day": to_date("ts"),
            "quarter": bucket_of_day("ts"),
            "residual": col(value_col).cast("double"),
        }
    )
    for axis in ("day", "quarter") * iterations:
        effect = median("residual").over(Window.partitionBy(axis, *keys))
        residuals = residuals.withColumn("residual", col("residual") - effect)
    return residuals.select(
        *grid.columns, (col(value_col) - col("residual")).alias("baseline"), "residual"
    )
