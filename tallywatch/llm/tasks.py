"""Running array code on Spark partitions, in portions that bound the memory of a task."""

import gc
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.functions.frames import repartition_by_keys
from tallywatch.llm.arrays import lengths_to_offsets, run_start_mask, batch_ranges
from tallywatch.sources.folders import FileSystemClient
from tallywatch.sources.scratch import new_scratch_path

SLICE_BYTES = 1 << 21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]
Model = TypeVar("Model")

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_model_cache: dict[str, tuple[object, object]] = {}


def resident(module: str, build: Callable[..., Model], definition: object) -> Model:
    """``build(definition)``, which a worker keeps, caches and all, until it runs a task of another module."""
    if module not in _model_cache or _model_cache[module][0] != definition:
        _model_cache[module] = definition, build(definition)
    return _model_cache[module][1]


def map_partitions(
    rows: DataFrame,
    function: Callable[..., Iterable[Columns]],
    schema: str,
    *arguments: object,
) -> DataFrame:
    """The columns that ``function(batches, *arguments)`` yields for each partition."""
    return _map_in_arrow(
        rows, lambda batches: function(batches, *arguments), schema, function
    )


def map_texts(
    rows: DataFrame, function: Callable[..., Columns], schema: str, *arguments: object
) -> DataFrame:
    """The columns that ``function(batch, *arguments)`` returns for small batches of binary ``data``."""

    def on_slices(batches: Batches) -> Iterator[Columns]:
        return (function(part, *arguments) for part in slice_batches(batches))

    return _map_in_arrow(rows, on_slices, schema, function)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[..., Iterable[tuple]],
    schema: str,
    *arguments: object,
) -> DataFrame:
    """The rows that ``function(group, *arguments)`` yields for each value of the integer ``keys``.

    Like ``applyInArrow`` without its round trip per group. The caller bounds the size of groups.
    """

    def on_groups(batches: Batches) -> Iterator[Columns]:
        found: list[tuple] = []
        for number, group in enumerate(group_batches(batches, keys), start=1):
            found.extend(function(group, *arguments))
            if number % 256 == 0:
                yield tuple(zip(*found))
                found = []
        yield tuple(zip(*found))

    return _map_in_arrow(
        repartition_by_keys(rows, *keys).sortWithinPartitions(*keys),
        on_groups,
        schema,
        function,
    )


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., Columns],
    schema: str,
    *arguments: object,
) -> Callable[..., Column]:
    """A column function giving the struct of ``function(*columns, *arguments)``.

    It is called on slices that are small by the first column, which holds binary texts or lists.
    """
    _ship_library(spark)
    _limit_arrow_batch_size(spark)
    fields = StructType.fromDDL(schema)
    types = to_arrow_schema(fields)

    def apply(*columns: pa.Array) -> pa.Array:
        _evict_models_for(function)
        parts = (
            [column[first:last] for column in columns]
            for first, last in _slice_ranges(columns[0])
        )
        return pa.concat_batches(
            [_to_record_batch(function(*part, *arguments), types) for part in parts]
        ).to_struct_array()

    apply.__name__ = function.__name__
    return arrow_udf(apply, fields)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """The same rows in batches with about ``SLICE_BYTES`` of ``data``; a longer row stands alone."""
    for batch in batches:
        for first, last in _slice_ranges(batch["data"]):
            yield batch.slice(first, last - first)


def group_batches(batches: Batches, keys: Sequence[str]) -> Batches:
    """One batch per run of equal ``keys``."""
    parts: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.logical_or.reduce([run_start_mask(column) for column in columns])
        )
        for first, last in pairwise([*starts.tolist(), len(batch)]):
            key = [column[first] for column in columns]
            if parts and key != current:
                yield _concat_batches(parts)
                parts = []
            current = key
            parts.append(batch.slice(first, last - first))
    if parts:
        yield _concat_batches(parts)


def _slice_ranges(column: pa.Array) -> Iterator[tuple[int, int]]:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return batch_ranges(
        lengths_to_offsets(lengths.fill_null(0).to_numpy()), SLICE_BYTES
    )


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _map_in_arrow(
    rows: DataFrame,
    run: Callable[[Batches], Iterable[Columns]],
    schema: str,
    task: Callable,
) -> DataFrame:
    _ship_library(rows.sparkSession)
    _limit_arrow_batch_size(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    types = to_arrow_schema(fields)

    def apply(batches: Batches) -> Batches:
        _evict_models_for(task)
        return (_to_record_batch(columns, types) for columns in run(batches) if columns)

    apply.__name__ = task.__name__
    return rows.mapInArrow(apply, fields)


def _evict_models_for(task: Callable) -> None:
    if _model_cache and task.__module__ not in _model_cache:
        _model_cache.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, types: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, types.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=types)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send about a slice at a time, unless the session has chosen a size.

    Each task holds several copies of a batch outside the heap, where nothing can spill.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)


def _ship_library(spark: SparkSession) -> None:
    """Send this library to the executors once, so that it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).resolve().parents[1]
    with zipfile.ZipFile(content := io.BytesIO(), "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    file = f"{new_scratch_path(spark, 'code')}/{package.name}-tasks.zip"
    folders = FileSystemClient(spark, file)
    folders.write(file, content.getvalue())
    spark.sparkContext.addPyFile(folders.qualified(file))
    _contexts_with_library.add(spark.sparkContext)
