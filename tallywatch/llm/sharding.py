"""Shard a table along a Hilbert curve so that filters on any dimension can skip files.

Rows that are close on the curve are close in every dimension. Each contiguous range of the curve therefore
has a small bounding box, whereas a lexicographic sort gives tight bounds only on its leading column.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallywatch.llm.arrays import flatten_binary
from tallywatch.llm.frames import with_running_totals, steps
from tallywatch.llm.tasks import Columns, make_text_udf
from tallywatch.sources.scratch import Materializer, materialize

CELL_BITS = 8
BOUNDS_FOLDER = "_bounds/table"


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | Literal[1] = 1,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, replacing any columns with those names.

    Up to seven ``dimensions`` of any orderable type are each split into 256 equal-frequency buckets,
    nulls first. Rows are sorted by Hilbert index, with ties broken by row hash, and split into ranges of
    equal ``weight``. By default, shard row counts differ by at most one. With a weight column, each shard's
    total is within one row's weight of the mean. A null or non-positive weight counts as 1.
    """
    if not 0 < len(dimensions) * CELL_BITS < 64 or n_shards < 1:
        raise ValueError(
            "sharding needs one to seven dimensions and at least one shard"
        )
    spark = df.sparkSession
    row_weight = greatest(
        col(weight) if isinstance(weight, str) else lit(1), lit(1)
    ).cast("long")
    with steps(spark) as store:
        weighted = df.select(struct("*").alias("row"), row_weight.alias("weight"))
        # The unique id lets the sort split even a large group of identical rows across partitions.
        tiebreakers = {
            "tie": xxhash64(to_json("row")),
            "serial": monotonically_increasing_id(),
        }
        weighted = store(weighted.withColumns(tiebreakers))
        buckets = [
            _quantile_bucket(weighted, col("row")[name], store) for name in dimensions
        ]
        point = unhex(concat(*[lpad(F.hex(bucket), 2, "0") for bucket in buckets]))
        index = make_text_udf(spark, _curve_indexes, "index long", len(dimensions))(
            point
        )["index"]
        indexed = store(weighted.withColumn("index", index))
        ordered = with_running_totals(
            indexed, ["index", "tie", "serial"], "weight", store
        )
        shard = expr(
            f"CAST(CAST(before AS DECIMAL(20)) * {n_shards:d} DIV total AS INT)"
        )
        sharded = materialize(ordered.select("row", "position", shard.alias("shard")))
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = col("position") - col("first")
    return sharded.join(broadcast(shard_starts), "shard").select(
        *passthrough_cols, "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot, with per-shard min/max bounds."""
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(path)
    min_max_cols = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    schema_template = lit(None).cast(sharded.schema).alias("template")
    bounds = sharded.groupBy("shard").agg(struct(*min_max_cols).alias("box"))
    bounds.select("*", schema_template).write.parquet(f"{path}/{BOUNDS_FOLDER}")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Read rows within the inclusive per-dimension ``ranges``, pruning shards that do not overlap them."""
    bounds = spark.read.parquet(f"{path}/{BOUNDS_FOLDER}")
    df = spark.read.schema(bounds.schema["template"].dataType).parquet(path)
    for name, (low, high) in ranges.items():
        extent = col("box")[name]
        bounds = bounds.filter((extent["low"] <= high) & (extent["high"] >= low))
        df = df.filter(col(name).between(low, high))
    return df.filter(
        col("shard").isin([shard for (shard,) in bounds.select("shard").collect()])
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates using Skilling's transform."""
    axes = points.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Interleave the bits and decode the Gray code by XORing each with the previous output bit.
            index = index << 1 | (axis >> level ^ index) & 1
    return index


def _curve_indexes(points: pa.Array, n_dimensions: int) -> Columns:
    return [
        hilbert_index(flatten_binary(points)[0].reshape(-1, n_dimensions), CELL_BITS)
    ]


def _quantile_bucket(df: DataFrame, value: Column, store: Materializer) -> Column:
    """Bucket each value by its exact midrank. Only each bucket's minimum is collected to the driver."""
    histogram = store(df.groupBy(value.alias("value")).count())
    ranked = with_running_totals(histogram, ["value"], "count", store).filter(
        "value IS NOT NULL"
    )
    bucket = floor((col("before") + col("count") / 2) / col("total") * (1 << CELL_BITS))
    lower_bounds = ranked.groupBy(bucket.alias("cell")).agg(F.min("value")).collect()
    return _binary_search_bucket(value, sorted(lower_bounds, key=lambda row: row.cell))


def _binary_search_bucket(
    value: Column, lower_bounds: Sequence[tuple[int, object]]
) -> Column:
    if len(lower_bounds) <= 1:
        return when(value.isNull(), 0).otherwise(
            lower_bounds[0][0] if lower_bounds else 0
        )
    middle = len(lower_bounds) // 2
    upper_half = when(
        value >= lit(lower_bounds[middle][1]),
        _binary_search_bucket(value, lower_bounds[middle:]),
    )
    return upper_half.otherwise(_binary_search_bucket(value, lower_bounds[:middle]))
