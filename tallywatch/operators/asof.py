"""Skew-resistant as-of lookups that avoid sorting a hot key in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallywatch.functions.clock import bucket_start
from tallywatch.functions.frames import union_by_name

SLOT = timedelta(hours=1)


def with_latest_before(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the maximum non-null ``value`` over preceding rows with the same ``keys``.

    Rows are ordered by ``time``, then ``ties``. If ``value`` increases in that order, this is an
    as-of self-join. Identical rows are deduplicated, with their count stored in ``copies``.

    Each key's rows are partitioned into hourly slots that are sorted independently. A seed row in
    each slot carries forward the value from preceding slots, computed from per-slot aggregates.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    slotted = df.withColumn("slot", bucket_start("time", SLOT))
    deduplicated = slotted.groupBy(*df.columns, "slot").agg(count("*").alias("copies"))
    preceding_slots_window = (
        Window.partitionBy(*keys).orderBy("slot").rowsBetween(*preceding_frame)
    )
    # copies > 0 is always true, but referencing the column lets both branches share one scan and shuffle.
    seed_rows = (
        deduplicated.groupBy(*keys, "slot")
        .agg(F.max(when(col("copies") > 0, value)).alias("closing"))
        .select(
            *keys,
            "slot",
            F.max("closing").over(preceding_slots_window).alias("carried")
        )
        .filter(col("carried").isNotNull())
    )

    # Seed rows have a null time, so they sort first, and null copies, which is used to filter them out.
    is_seed_row = col("copies").isNull()
    preceding_rows_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy("time", *ties)
        .rowsBetween(*preceding_frame)
    )
    latest_value = F.max(when(is_seed_row, col("carried")).otherwise(value)).over(
        preceding_rows_window
    )
    timeline = union_by_name([deduplicated, seed_rows])
    return timeline.select(*df.columns, "copies", latest_value.alias(name)).filter(
        ~is_seed_row
    )
