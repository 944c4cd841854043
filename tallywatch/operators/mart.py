"""Aggregate daily user activity into mart rows, and audit and reconcile stored marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import has_user, total, totals
from tallywatch.functions.segments import DIMENSIONS, segment_array
from tallywatch.operators.activity import (
    USER_DAY_KEY,
    Population,
    aggregate_message_activity,
    aggregate_message_pairs,
    aggregate_daily_user_activity,
)
from tallywatch.sources.schemas import MART_KEY, MEASURES, MESSAGE_MEASURES


def unpivot_dimensions(
    activity: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Unpivot daily user activity to one row per input row and dimension, dropping ``user_id``."""
    return activity.select("event_date", inline(segment_array(dimensions)), *measures)


def sum_by_segment(
    activity: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum daily user activity into mart rows for each dimension separately, in a single pass.

    Rows are pre-aggregated by attribute combination, so only those totals are unpivoted.
    """
    combinations = activity.groupBy("event_date", *dimensions).agg(*totals(measures))
    return (
        unpivot_dimensions(combinations, dimensions, measures)
        .groupBy(*MART_KEY)
        .agg(*totals(measures))
    )


def build_mart_rows(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    population: Population = Population.EVERYONE,
    estimate: bool = False,
) -> DataFrame:
    """Build the mart rows for every date in the given events."""
    return sum_by_segment(
        aggregate_daily_user_activity(feed, messages, dimensions, population, estimate),
        dimensions,
    )


def attribute_messages_to_latest_segment(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum message measures by segment, counting each user once under their last known attributes.

    Attributes come from the user's latest feed row as of the end of the day. Ties are broken by
    taking the greatest attribute values.
    """
    attribute_history = (
        feed.filter(has_user())
        .groupBy("user_id", to_date("time").alias("event_date"), *dimensions)
        .agg(F.max("time").alias("time"))
        .select(*USER_DAY_KEY, struct("time", *dimensions).alias("sighting"))
    )
    message_activity = aggregate_message_activity(
        aggregate_message_pairs(messages)
    ).filter(has_user())
    as_of_window = Window.partitionBy("user_id").orderBy("event_date")
    attributed = (
        union_by_name([attribute_history, message_activity])
        .withColumn("sighting", F.max("sighting").over(as_of_window))
        .filter(col("messages_sent").isNotNull())
        .select("event_date", "sighting.*", *MESSAGE_MEASURES)
    )
    return sum_by_segment(attributed, dimensions, MESSAGE_MEASURES)


def audit_mart(mart: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Return a data quality status for every date in the mart's date range.

    ``status`` is the first that applies: ``missing``; ``conflicting`` (a key with different rows);
    ``unbalanced`` (a dimension is absent or its totals differ); ``repeated`` (duplicate rows); ``ok``.
    """
    by_key = (
        mart.groupBy(*MART_KEY, *MEASURES)
        .agg(count("*").alias("stored_rows"))
        .groupBy(*MART_KEY)
        .agg(count("*").alias("distinct_rows"), *totals(["stored_rows", *MEASURES]))
    )
    by_dimension = by_key.groupBy("event_date", "dimension").agg(
        count_if(col("distinct_rows") > 1).alias("conflicting_keys"),
        *totals(["stored_rows", "distinct_rows", *MEASURES]),
    )
    date_spine = mart.agg(
        sequence(F.min("event_date"), F.max("event_date")).alias("dates")
    ).select(explode("dates").alias("event_date"))
    sums = when(col("dimension").isin(list(dimensions)), struct(*MEASURES))
    by_date = (
        union_by_name([by_dimension, date_spine])
        .groupBy("event_date")
        .agg(
            total("stored_rows").alias("stored_rows"),
            (total("stored_rows") - total("distinct_rows")).alias("repeated_rows"),
            total("conflicting_keys").alias("conflicting_keys"),
            ((count(sums) == len(dimensions)) & (F.min(sums) == F.max(sums))).alias(
                "is_balanced"
            ),
        )
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("conflicting_keys") > 0, "conflicting")
        .when(~col("is_balanced"), "unbalanced")
        .when(col("repeated_rows") > 0, "repeated")
        .otherwise("ok")
    )
    return by_date.withColumn("status", status).drop("is_balanced")


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return stored minus recomputed measures per mart key.

    ``status`` is ``missing``, ``extra``, ``equal`` or ``differs``.
    """
    diff_cols = [f"{name}_diff" for name in MEASURES]
    compared = (
        union_by_name(
            [stored.withColumn("sign", lit(1)), recomputed.withColumn("sign", lit(-1))]
        )
        .groupBy(*MART_KEY)
        .agg(
            (F.max("sign") == 1).alias("is_stored"),
            (F.min("sign") == -1).alias("is_fresh"),
            *[
                F.sum(col("sign") * col(name)).alias(diff)
                for name, diff in zip(MEASURES, diff_cols)
            ],
        )
    )
    status = (
        when(~col("is_stored"), "missing")
        .when(~col("is_fresh"), "extra")
        .when((least(*diff_cols) == 0) & (greatest(*diff_cols) == 0), "equal")
        .otherwise("differs")
    )
    return compared.select(*MART_KEY, status.alias("status"), *diff_cols)
