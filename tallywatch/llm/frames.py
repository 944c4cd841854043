"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallywatch.functions.frames import get_parallelism
from tallywatch.sources.scratch import Materializer, workspace

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def select_text_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded text as ``data``."""
    return documents.select(col("doc_id").cast("long"), utf8_bytes().alias("data"))


def digest(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, to shuffle in place of the full content.

    The result is non-nullable. Otherwise, every join on it would recompute the hash to filter out nulls.
    """
    return coalesce(substring(unhex(sha2(data, 256)), 1, 16), lit(b""))


def row_key(content: Column) -> Column:
    """Build a join key from ``doc_id`` and a hash of the row's ``content``.

    The hash distinguishes rows with null or duplicate ids, and the id avoids skew from duplicate texts.
    """
    checksum = coalesce(unhex(lpad(F.hex(xxhash64(content)), 16, "0")), lit(b""))
    return concat(
        checksum, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def with_row_key(documents: DataFrame, content: Column) -> DataFrame:
    """Select the :func:`row_key` as ``key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key(content).alias("key"), struct("*").alias("row"))


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Open a :func:`workspace` that cleans up each step's shuffle files as soon as it is materialized."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with workspace(spark) as store:
            yield store
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def with_running_totals(
    df: DataFrame, order_cols: Sequence[str], weight_col: str, store: Materializer
) -> DataFrame:
    """Add each row's ``position`` by ``order_cols``, the cumulative weight ``before`` it, and the ``total`` weight.

    Range partitions are summed in parallel, so the global window processes only one row per partition.
    """
    n_partitions = get_parallelism(df.sparkSession)
    partitioned = store(
        df.repartitionByRange(n_partitions, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    offset_window = Window.orderBy("range")
    offsets = (
        partitioned.groupBy("range")
        .agg(count("*").alias("size"), F.sum(weight_col).alias("weight"))
        .select(
            "range",
            (F.sum("size").over(offset_window) - col("size")).alias("position"),
            (F.sum("weight").over(offset_window) - col("weight")).alias("before"),
            F.sum("weight").over(Window.partitionBy()).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        "position": col("position") + row_number().over(running_window) - 1,
        "before": col("before")
        + F.sum(weight_col).over(running_window)
        - col(weight_col),
    }
    with_offsets = partitioned.repartitionById(n_partitions, "range").join(
        broadcast(offsets), "range"
    )
    return with_offsets.withColumns(running_totals).drop("range")
