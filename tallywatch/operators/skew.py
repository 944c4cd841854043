"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from tallywatch.functions.frames import get_parallelism
from tallywatch.sources.scratch import materialize

BROADCAST_ROWS = 1_000_000
HOT_ROWS = 50_000
MOST_HOT_KEYS = 1_000
SALTS = 256
SALT = "salt"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of fixed-width columns and broadcast it if it has at most ``BROADCAST_ROWS`` rows.

    Larger DataFrames fall back to a shuffle join.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def is_in_values(column: str, values: Sequence[int]) -> Column:
    """Build the equivalent of ``isin`` without making one JVM call per value."""
    sql_literals = ", ".join(f"{value:d}L" for value in values)
    return expr(f"`{column}` IN ({sql_literals})") if values else lit(False)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> list[int]:
    """Return at most ``1 / min_share`` values, including all that occur in more than ``min_share`` of the rows.

    Runs in one pass without shuffling rows: each task keeps a Misra-Gries summary of that size. There is
    one task per core rather than per file, so the number of summaries to merge does not grow with the input.
    """
    return (
        df.select(column)
        .coalesce(get_parallelism(df.sparkSession))
        .freqItems([column], min_share)
        .first()[0]
    )


def is_hot_key(size: str) -> Column:
    """Check whether the row count in column ``size`` reaches the salting threshold."""
    return col(size) >= HOT_ROWS


def find_hot_keys(key_counts: DataFrame, key: str, size: str) -> list[int]:
    """Return the keys to salt, given one row per key with its row count.

    Only the 1,000 largest keys are collected. Any other key accounts for under 0.1% of the rows
    and is joined unsalted with the same result.
    """
    hot_keys = (
        key_counts.filter(is_hot_key(size))
        .orderBy(desc(size), key)
        .limit(MOST_HOT_KEYS)
    )
    return [row[0] for row in hot_keys.select(key).collect()]


def salted(df: DataFrame, key: str, hot_keys: Sequence[int]) -> DataFrame:
    """Salt the skewed side of a join: rows with hot keys get a salt from their row hash, others get 0."""
    salt = pmod(F.hash(*df.columns), lit(SALTS))
    return df.withColumn(SALT, when(is_in_values(key, hot_keys), salt).otherwise(0))


def replicate_hot_keys(
    lookup: DataFrame, key: str, hot_keys: Sequence[int]
) -> DataFrame:
    """Replicate each hot key's row on the lookup side of a join, once per salt value."""
    max_salt = when(is_in_values(key, hot_keys), SALTS - 1).otherwise(0)
    return lookup.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Inner, left, semi or anti join to a ``lookup`` table with one row per key, salting ``hot_keys``."""
    if not hot_keys:
        return df.join(lookup, key, how)
    return (
        salted(df, key, hot_keys)
        .join(replicate_hot_keys(lookup, key, hot_keys), [key, SALT], how)
        .drop(SALT)
    )
