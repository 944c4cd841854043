"""Base class for streaming jobs: checkpoints, triggers and replay of historical data."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.functions.clock import DAY, format_duration
from tallywatch.functions.frames import get_parallelism, union_by_name
from tallywatch.operators.arrivals import compute_arrival_cutoffs
from tallywatch.sources.inputs import read_input
from tallywatch.sources.schemas import Table
from tallywatch.streaming.landing import LandingZone

POLL_SECONDS = 5

Settings = Mapping[str, str]

_QUERY_START_LOCK = Lock()


@dataclass
class StreamJob(ABC):
    """A job that reads a landing zone and writes its output and checkpoints under ``target``."""

    landing: LandingZone
    target: str

    inputs: ClassVar[tuple[Table, ...]]
    """The input tables to stream, with their required columns."""

    settings: ClassVar[Settings] = {}
    """Default Spark settings for the job's queries. Session settings take precedence."""

    rows_per_core: ClassVar[int] = 2_000_000
    """Maximum rows per core in one replay increment, which bounds the state size of a micro-batch."""

    @property
    def spark(self) -> SparkSession:
        return self.landing.spark

    @abstractmethod
    def writers(self) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, every: timedelta | None = None, overrides: Settings | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries. ``every`` is the trigger interval; without it they stop once caught up."""
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_duration(every)}
        )
        with _temporary_session_settings(self.spark, self.settings, overrides or {}):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.target}/checkpoints/{name}"
                )
                for name, writer in self._writers.items()
            ]

    def run(
        self, every: timedelta | None = None, overrides: Settings | None = None
    ) -> None:
        """Like :meth:`start`, but await termination. If one query fails, stop the others and raise its error."""
        active_queries = queries = self.start(every, overrides)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(self, source: str, deliveries: int = 3) -> DataFrame:
        """Backtest the job on stored tables and return its result. Use a dedicated landing zone.

        Rows are delivered unchanged, in arrival order and in at least ``deliveries`` increments. For each
        increment the job resumes from its checkpoint, catches up and stops. A final heartbeat advances
        the watermark past the end of the data to close the remaining windows.
        """
        input_dfs = [read_input(self.spark, source, table) for table in self.inputs]
        cores = get_parallelism(self.spark)
        min_increments = math.ceil(
            union_by_name(input_dfs).count() / (cores * self.rows_per_core)
        )
        cutoffs = compute_arrival_cutoffs(input_dfs, max(deliveries, min_increments))

        for cutoff in self.landing.deliver_in_parts(
            list(zip(self.inputs, input_dfs)), cutoffs
        ):
            is_last = cutoff == cutoffs[-1]
            if is_last:
                self.landing.heartbeat(cutoff + DAY)
            # Each increment closes the previous one's windows, so only the last needs a no-data micro-batch.
            overrides = {
                "spark.sql.streaming.noDataMicroBatches.enabled": str(is_last).lower(),
                "spark.sql.shuffle.partitions": str(cores),
            }
            self.run(overrides=overrides)
        return self.result()

    @cached_property
    def _writers(self) -> Mapping[str, DataStreamWriter]:
        return self.writers()


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, defaults: Settings, overrides: Settings
) -> Iterator[None]:
    """Apply session settings under a lock while queries start and copy them, then restore the originals."""
    with _QUERY_START_LOCK:
        keys = {*defaults, *overrides}
        original_settings = {
            key: value for key, value in spark.conf.getAll.items() if key in keys
        }
        try:
            for key, value in {**defaults, **original_settings, **overrides}.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in keys - original_settings.keys():
                spark.conf.unset(key)
            for key, value in original_settings.items():
                spark.conf.set(key, value)
