"""Counts and ratios with consistent handling of nulls, division by zero and infinities."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_if,
    lit,
    shiftrightunsigned,
    theta_sketch_agg,
    try_divide,
    when,
    xxhash64,
)

from tallywatch.functions.clock import as_column

# A theta sketch keeps at most 2**13 hashes. It is exact up to that many ids, has about 1.1% error
# beyond that, and is unaffected by input order or duplicates.
SKETCH_BITS = 13


def is_view() -> Column:
    """Return whether a feed row is a view (case- and whitespace-sensitive)."""
    return col("action") == "view"


def is_like() -> Column:
    """Return whether a feed row is a like (case- and whitespace-sensitive)."""
    return col("action") == "like"


def has_user() -> Column:
    """Return whether the row belongs to a logged-in user."""
    return col("user_id").isNotNull()


def is_between_distinct_users() -> Column:
    """Return whether a message's sender and receiver are non-null and different."""
    return col("user_id") != col("receiver_id")


def action_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` aggregates for feed rows."""
    return [count_if(is_view()).alias("views"), count_if(is_like()).alias("likes")]


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null if there are none."""
    filtered_value = value if condition is None else when(condition, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def totals(columns: Iterable[str]) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def id_sketch(ids: Column | str) -> Column:
    """Aggregate the distinct non-null ``ids`` into a theta sketch of at most 64 KB."""
    return theta_sketch_agg(ids, SKETCH_BITS)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null on division by zero."""
    return try_divide(numerator, denominator)


def unbounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts, returning infinity for ``x/0`` and null for ``0/0``.

    The anomaly detector needs this: likes without any views are an anomaly, not a missing value.
    """
    is_infinite = (as_column(denominator) == 0) & (as_column(numerator) > 0)
    return when(is_infinite, math.inf).otherwise(ratio(numerator, denominator))


def finite_or_null(value: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def percent(fraction: Column | str) -> Column:
    """Convert a fraction to a percentage, rounded half-even to two decimal places."""
    return bround(as_column(fraction) * 100, 2)


def relative_change(value: Column | str, previous: Column | str) -> Column:
    """Return the absolute change as a fraction of the previous value, or null if undefined."""
    return finite_or_null(F.abs(1 - ratio(value, previous)))


def uniform_hash(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)
