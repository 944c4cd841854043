"""Split stored events into incremental batches by ingestion time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, when

from tallywatch.functions.clock import ingested_between
from tallywatch.functions.frames import union_by_name


def compute_arrival_cutoffs(
    tables: Sequence[DataFrame], increments: int
) -> list[datetime]:
    """Return ascending ingestion time cutoffs that split rows into ``increments`` similarly sized batches.

    The last cutoff covers every row. Fewer are returned only when many rows share an ingestion time.
    """
    arrivals = union_by_name(df.select("ingested_at") for df in tables)
    percentiles = [n / increments for n in range(1, increments + 1)]
    cutoffs, max_ingested_at = arrivals.agg(
        percentile_approx("ingested_at", percentiles, 20 * increments),
        F.max("ingested_at"),
    ).first()
    return [] if max_ingested_at is None else sorted({*cutoffs[:-1], max_ingested_at})


def assign_increment_number(
    cutoffs: Sequence[datetime], start_index: int = 0
) -> Column:
    """Return each row's increment number, counted from ``start_index``, by binary search over ``cutoffs``."""
    if len(cutoffs) <= 1:
        return lit(start_index)
    mid = len(cutoffs) // 2
    in_first_half = when(
        ingested_between(None, cutoffs[mid - 1]),
        assign_increment_number(cutoffs[:mid], start_index),
    )
    return in_first_half.otherwise(
        assign_increment_number(cutoffs[mid:], start_index + mid)
    )
