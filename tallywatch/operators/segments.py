"""Feed KPIs sliced by user attributes."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from tallywatch.functions.clock import week_start
from tallywatch.functions.frames import get_parallelism
from tallywatch.functions.measures import (
    action_counts,
    is_like,
    is_view,
    ratio,
    total,
    totals,
)
from tallywatch.functions.segments import DIMENSIONS, SEGMENT_COLUMNS, segment_array
from tallywatch.operators.activity import aggregate_feed_activity
from tallywatch.sources.schemas import FEED_MEASURES
from tallywatch.sources.scratch import with_min_shuffle_partitions

CELLS_PER_TASK = 4_000_000


def roll_up(
    activity: DataFrame, period_col: str, cells: Column, users_col: str, max_cells: int
) -> DataFrame:
    """Aggregate per-user feed activity into views, likes and exact distinct users per period and cell.

    ``cells`` is an array of structs, one per group that a row contributes to. Rows are first partitioned by
    user, so they are exploded and deduplicated without another shuffle. A single sort finds a user's first
    row in each cell; an aggregate would store every user and cell twice, in two hash tables.

    Spark sizes tasks by shuffle size, which does not reflect this fan-out. ``max_cells`` is an upper bound
    on the exploded row count and sets the partition count, so more events yield more tasks, not larger ones.
    This also applies to the aggregate that produces ``activity``, however few partitions the session has.
    """
    num_partitions = max(
        get_parallelism(activity.sparkSession), math.ceil(max_cells / CELLS_PER_TASK)
    )
    exploded = activity.repartition(num_partitions, "user_id", period_col).select(
        "user_id", *FEED_MEASURES, period_col, inline(cells)
    )
    keys = [
        name for name in exploded.columns if name not in {"user_id", *FEED_MEASURES}
    ]
    is_first = (
        row_number().over(Window.partitionBy("user_id", *keys).orderBy(lit(0))) == 1
    )
    with_unique_ids = exploded.withColumn("user_id", when(is_first, col("user_id")))
    return with_min_shuffle_partitions(
        with_unique_ids.groupBy(*keys).agg(
            F.count("user_id").alias(users_col), *totals(FEED_MEASURES)
        ),
        num_partitions,
    )


def compute_week_over_week(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute weekly KPIs per segment and their ratios to the previous calendar week."""
    activity = aggregate_feed_activity(
        feed, dimensions, week_start("time").alias("week_start")
    )
    weekly = roll_up(
        activity,
        "week_start",
        segment_array(dimensions),
        "active_users",
        feed.count() * len(dimensions),
    )
    previous_week = (
        Window.partitionBy(*SEGMENT_COLUMNS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    ratio_to_kpi = {
        "users_ratio": "active_users",
        "views_ratio": "views",
        "ctr_ratio": "ctr",
    }
    return weekly.withColumn("ctr", ratio("likes", "views")).withColumns(
        {
            name: ratio(kpi, F.max(kpi).over(previous_week))
            for name, kpi in ratio_to_kpi.items()
        }
    )


def build_kpi_cube(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute daily KPIs for every subset of ``dimensions``.

    The ``by_*`` flags distinguish a rolled-up attribute from one whose value is null.
    """

    def build_cell(grouping_mask: Sequence[bool]) -> Column:
        flags = [
            lit(included).alias(f"by_{name}")
            for name, included in zip(dimensions, grouping_mask)
        ]
        values = [
            when(lit(included), col(name)).alias(name)
            for name, included in zip(dimensions, grouping_mask)
        ]
        return struct(*flags, *values)

    cells = [
        build_cell(grouping_mask)
        for grouping_mask in product((False, True), repeat=len(dimensions))
    ]
    activity = aggregate_feed_activity(feed, dimensions, to_date("time").alias("date"))
    daily = roll_up(activity, "date", array(*cells), "dau", feed.count() * len(cells))
    return daily.withColumn("ctr", ratio("likes", "views"))


def decompose_ctr_change(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Decompose the day-over-day change in click-through rate into rate and mix effects per segment.

    ``rate_effect`` comes from a change in the segment's own CTR, and ``mix_effect`` from a change in its
    share of views while its CTR differs from the average. Within one dimension, the two sum to the total
    change. If a segment has no views on one of the two days, its entire contribution is mix effect. A date
    is only included if both it and the previous calendar day have views.
    """
    daily = (
        feed.filter(is_view() | is_like())
        .groupBy(to_date("time").alias("date"), *dimensions)
        .agg(*action_counts())
        .select("date", inline(segment_array(dimensions)), *FEED_MEASURES)
        .withColumn("days_ahead", explode(lit([0, 1])))
    )
    day_filters = {"now": col("days_ahead") == 0, "before": col("days_ahead") == 1}
    counts = {
        f"{name}_{suffix}": total(name, cond)
        for suffix, cond in day_filters.items()
        for name in FEED_MEASURES
    }
    paired = daily.groupBy(
        date_add("date", "days_ahead").alias("date"), *SEGMENT_COLUMNS
    ).agg(*[count.alias(name) for name, count in counts.items()])
    day_window = Window.partitionBy("date", "dimension")
    with_totals = paired.withColumns(
        {f"all_{name}": F.sum(name).over(day_window) for name in counts}
    )

    def ratio_delta(numerator: str, denominator: str) -> Column:
        return ratio(f"{numerator}_now", f"{denominator}_now") - ratio(
            f"{numerator}_before", f"{denominator}_before"
        )

    previous_ctr = ratio("all_likes_before", "all_views_before")
    contribution = ratio_delta("likes", "all_views") - previous_ctr * ratio_delta(
        "views", "all_views"
    )
    rate_effect = coalesce(
        ratio("views_now", "all_views_now") * ratio_delta("likes", "views"), lit(0.0)
    )
    return with_totals.filter(contribution.isNotNull()).select(
        "date",
        *SEGMENT_COLUMNS,
        rate_effect.alias("rate_effect"),
        (contribution - rate_effect).alias("mix_effect"),
        ratio_delta("all_likes", "all_views").alias("ctr_change"),
    )
