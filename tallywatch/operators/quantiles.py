"""Exact quantiles per group, for groups too large for the in-memory ``percentile`` aggregate."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, log1p, when

BINS_PER_LOG_UNIT = 64


def compute_exact_quantiles(
    histogram: DataFrame,
    key: str,
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one column per entry of ``quantiles`` for each ``key``, interpolated at ``p * (n - 1)``.

    ``histogram`` holds each key's non-negative values and their counts; null values are skipped.
    It is read twice, so pass a materialized DataFrame. Values are grouped into logarithmic bins,
    whose counts identify the few bins that contain the target ranks. Only those bins are sorted.
    """
    binned = (
        histogram.select(key, value_col, count_col)
        .toDF("key", "value", "count")
        .filter(col("value").isNotNull())
        .withColumn("bin", floor(log1p("value") * BINS_PER_LOG_UNIT))
    )
    positions = {name: (col("n") - 1) * p for name, p in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    key_window = Window.partitionBy("key")
    start_rank = col("below")
    size = col("size")
    target_bins = (
        binned.groupBy("key", "bin")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "below": F.sum(size).over(key_window.orderBy("bin")) - size,
                "n": F.sum(size).over(key_window),
            }
        )
        .filter(
            greatest(
                *[rank.between(start_rank, start_rank + size - 1) for rank in ranks]
            )
        )
    )
    cumulative_count = start_rank + F.sum("count").over(
        Window.partitionBy("key", "bin").orderBy("value")
    )
    ranked = binned.join(target_bins, ["key", "bin"]).withColumn(
        "up_to_value", cumulative_count
    )
    quantile_exprs = [
        _interpolate_quantile(position).alias(name)
        for name, position in positions.items()
    ]
    return ranked.groupBy(col("key").alias(key)).agg(*quantile_exprs)


def _interpolate_quantile(position: Column) -> Column:
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return lower + (upper - lower) * F.min(position % 1)


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("up_to_value") > rank, col("value")))
