"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the session's shuffle partition count, if set explicitly.

    Otherwise use the core count. A non-local cluster may still scale up, so it gets at least Spark's default.
    """
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return shuffle_partitions
    is_local = sc.master.partition("[")[0] == "local"
    return (
        sc.defaultParallelism
        if is_local
        else max(sc.defaultParallelism, shuffle_partitions)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores.

    Use this before CPU-heavy work on small data, which adaptive query execution would
    otherwise coalesce into a few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def materialize_as_literal(summary: DataFrame) -> DataFrame:
    """Collect a small summary (a few rows per day or metric) and embed it in the plan instead of storing it."""
    return summary.sparkSession.createDataFrame(
        summary.toArrow(), summary.schema
    ).coalesce(1)


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` with nulls first.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_by, *other_cols)).alias("first"))
        .select(*keys, "first.*")
    )


def subtract_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, using null-safe equality.

    Unlike ``subtract``, this deduplicates map-side and needs only one shuffle.
    """
    combined = union_by_name([df, existing_df.withColumn("is_known", lit(True))])
    deduplicated = combined.groupBy(*df.columns).agg(
        F.max("is_known").alias("is_known")
    )
    return deduplicated.filter(col("is_known").isNull()).drop("is_known")
