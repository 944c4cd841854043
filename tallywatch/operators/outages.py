"""Detect gaps in which a service recorded no events, which the alert series skips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tallywatch.functions.clock import BUCKET
from tallywatch.functions.periods import Period
from tallywatch.operators.buckets import align_to_grid, count_rows_per_bucket


def detect_outages(feed: DataFrame, messages: DataFrame, period: Period) -> DataFrame:
    """Return each run of consecutive empty buckets per source.

    ``other_rows`` counts the other source's rows, to distinguish an outage from a low-traffic period.
    """

    def build_source_counts(source: str, other: str) -> Column:
        return struct(
            lit(source).alias("source"),
            col(source).alias("own_rows"),
            col(other).alias("other_rows"),
        )

    grid = align_to_grid(
        [
            count_rows_per_bucket(feed, "feed"),
            count_rows_per_bucket(messages, "messenger"),
        ],
        period,
    )
    sources = array(
        build_source_counts("feed", "messenger"),
        build_source_counts("messenger", "feed"),
    )
    empty_buckets = grid.select("ts", inline(sources)).filter(col("own_rows") == 0)
    row_number = F.row_number().over(Window.partitionBy("source").orderBy("ts"))
    return (
        empty_buckets.withColumn("stretch", col("ts") - lit(BUCKET) * row_number)
        .groupBy("source", "stretch")
        .agg(
            F.min("ts").alias("gap_start"),
            (F.max("ts") + lit(BUCKET)).alias("gap_end"),
            count("*").alias("buckets"),
            F.sum("other_rows").alias("other_rows"),
        )
        .drop("stretch")
    )
