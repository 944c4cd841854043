"""Approximate distinct counts and heavy hitter detection using small, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
)

from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import SKETCH_BITS, has_user, id_sketch
from tallywatch.functions.segments import DIMENSIONS, SEGMENT_COLUMNS, segment_array
from tallywatch.operators.skew import find_frequent_values, is_in_values


def build_audience_sketches(
    feed: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build one ``sketch`` of distinct users per date and segment, each at most 64 KB."""
    return (
        feed.filter(has_user())
        .select(to_date("time").alias("date"), "user_id", *dimensions)
        .distinct()
        .select("date", inline(segment_array(dimensions)), "user_id")
        .groupBy("date", *SEGMENT_COLUMNS)
        .agg(id_sketch("user_id").alias("sketch"))
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate DAU and trailing 7-day WAU per segment, using only :func:`build_audience_sketches` output."""
    day_offset = col("days_later")
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date", day_offset).alias("date"), *SEGMENT_COLUMNS)
        .agg(
            F.max(when(day_offset == 0, theta_sketch_estimate("sketch"))).alias(
                "dau_estimate"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "wau_estimate"
            ),
        )
        .filter(col("dau_estimate").isNotNull())
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the ``user_id`` values that account for at least ``min_share`` of the non-null rows.

    A frequent-items pass finds at most ``2 / min_share`` candidates with no false negatives. A second
    pass counts them exactly and groups all other users under null, which avoids shuffling a row per user.
    """
    user_ids = df.filter(has_user()).select("user_id")
    is_candidate = is_in_values(
        "user_id", find_frequent_values(user_ids, "user_id", min_share / 2)
    )
    candidate_ids = user_ids.select(when(is_candidate, col("user_id")).alias("user_id"))
    counts = candidate_ids.groupBy("user_id").agg(count("*").alias("estimated_rows"))
    return (
        counts.agg(
            collect_list(struct("user_id", "estimated_rows")).alias("candidates"),
            F.sum("estimated_rows").alias("role_rows"),
        )
        .select(inline("candidates"), "role_rows")
        .filter(has_user() & (col("estimated_rows") / col("role_rows") >= min_share))
    )


def find_heavy_hitter_accounts(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Run :func:`find_heavy_hitters` separately for feed users, senders and receivers."""
    receivers = messages.select(col("receiver_id").alias("user_id"))
    return union_by_name(
        find_heavy_hitters(df, min_share).select(lit(role).alias("role"), "*")
        for role, df in (("feed", feed), ("sender", messages), ("receiver", receivers))
    )
