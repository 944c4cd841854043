"""Builders for small input tables. All users, messages and chats in the tests are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.sources.schemas import TABLES

MINUTE = timedelta(minutes=1)
LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1


def parse_time(value: str | datetime) -> datetime:
    """Parse an ISO 8601 string, or return a datetime unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_action(
    user_id,
    event_time,
    action="view",
    os="iOS",
    gender=1,
    age=20,
    post=1,
    delay=timedelta(0),
) -> tuple:
    """Build a feed row ingested ``delay`` after its event time."""
    return (
        user_id,
        parse_time(event_time),
        action,
        os,
        gender,
        age,
        post,
        parse_time(event_time) + delay,
    )


def make_message(sender_id, receiver_id, event_time, delay=timedelta(0)) -> tuple:
    """Build a message row ingested ``delay`` after its event time."""
    return (
        sender_id,
        receiver_id,
        parse_time(event_time),
        parse_time(event_time) + delay,
    )


def make_traffic(start: str, view_counts: Sequence[int]) -> dict[str, list[tuple]]:
    """Build rows for consecutive buckets, each with one user, one message and the given view count."""
    times = [
        parse_time(start) + 15 * MINUTE * index for index in range(len(view_counts))
    ]
    return {
        "feed_actions": [
            make_action(1, time)
            for time, count in zip(times, view_counts)
            for _ in range(count)
        ],
        "message_actions": [make_message(1, 2, time) for time in times],
    }


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_source(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write a source folder from rows keyed by table name. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            _make_arrow_table(table.schema, rows_by_table.pop(table.name, [])),
            table.path(str(folder)),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def _make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
