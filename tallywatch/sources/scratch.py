"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Whatever is written here outlives the loss of any executor. Results that a caller may still read are
never deleted: expire them with the storage's own retention rules.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallywatch.functions.frames import SHUFFLE_PARTITIONS
from tallywatch.sources.folders import FileSystemClient

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Narrow rows take about ten times their shuffle size in memory in a task that aggregates and reshuffles them.
ADVISORY_PARTITION_SIZE = "16m"

Materializer = Callable[[DataFrame], DataFrame]

_active_materializer: ContextVar[Materializer | None] = ContextVar(
    "enclosing_store", default=None
)
_SHUFFLE_CONFIG_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory only in local mode."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallywatch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the optimizer actual sizes
    instead of estimates that compound with each iteration of a loop.
    """
    materializer = _active_materializer.get()
    return (
        materializer(rows)
        if materializer
        else _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))
    )


def with_min_shuffle_partitions(rows: DataFrame, min_partitions: int) -> DataFrame:
    """Ensure shuffles for ``rows`` start with at least ``min_partitions``; AQE coalesces small partitions.

    Aggregations read the partition count from the session at execution time. If it is too low, ``rows``
    is materialized eagerly with overridden settings, which are then restored. That run coalesces
    partitions up to ``ADVISORY_PARTITION_SIZE``, unless the session sets its own advisory size.
    """
    conf = rows.sparkSession.conf
    with _SHUFFLE_CONFIG_LOCK:
        saved_conf = {
            key: conf.get(key, None)
            for key in (INITIAL_PARTITIONS_SETTING, ADVISORY_PARTITION_SIZE_SETTING)
        }
        if min_partitions <= int(
            saved_conf[INITIAL_PARTITIONS_SETTING] or conf.get(SHUFFLE_PARTITIONS)
        ):
            return rows
        try:
            conf.set(INITIAL_PARTITIONS_SETTING, min_partitions)
            conf.set(
                ADVISORY_PARTITION_SIZE_SETTING,
                saved_conf[ADVISORY_PARTITION_SIZE_SETTING] or ADVISORY_PARTITION_SIZE,
            )
            return materialize(rows)
        finally:
            for key, value in saved_conf.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in scratch storage and delete it on exit."""
    with FileSystemClient(
        spark, f"{get_checkpoint_dir(spark)}/tallywatch"
    ).temporary() as temp_dir:
        yield temp_dir


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` for intermediate results, which are deleted on exit."""
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _write_and_reload(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its final result and delete its intermediate results."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with workspace(rows.sparkSession) as materializer:
            token = _active_materializer.set(materializer)
            try:
                result_df = operator(rows, *args, **kwargs)
            finally:
                _active_materializer.reset(token)
            return materialize(result_df)

    return wrapper


def materialize_and_count(
    materializer: Materializer, rows: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and sum ``weight`` during the write, avoiding a separate Spark job."""
    observation = Observation()
    materialized_df = materializer(
        rows.observe(observation, F.sum(lit(weight).cast("long")).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
