"""Parse tab-separated warehouse exports into typed columns. Malformed lines never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType

from tallywatch.sources.schemas import BIGINT, FEED, INT, MESSAGES, TIME, Table

STATUS_OK = "ok"
EXPORTED_TABLES = (MESSAGES, FEED)
FIELD_TYPES = {
    field.name: field.dataType
    for table in EXPORTED_TABLES
    for field in table.schema
    if field.name != "ingested_at"
}

# Export formats for nulls, timestamps and integers.
NULL_MARKER = r"\N"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
NUMBER_PATTERN = r"\A-?[0-9]+\z"
PATTERNS = {TIME: TIME_PATTERN, BIGINT: NUMBER_PATTERN, INT: NUMBER_PATTERN}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each export line into a ``status`` plus typed fields if it is ``ok``, or the raw payload if not.

    The error statuses, in order of precedence, are ``unknown_table``, ``bad_shape``, ``bad_time`` and
    ``bad_number``. Values are not trimmed or unescaped.
    """
    parsed = (
        lines.withColumn("parts", split("payload", "\t", -1))
        .withColumns({f"raw_{name}": _raw_field(name) for name in FIELD_TYPES})
        .withColumns(
            {
                name: _typed(col(f"raw_{name}"), data_type)
                for name, data_type in FIELD_TYPES.items()
            }
        )
    )
    expected_field_count = coalesce(
        *[
            when(is_from_table(table), len(_get_export_columns(table)))
            for table in EXPORTED_TABLES
        ]
    )
    invalid_number_flags = [
        col(f"raw_{name}").isNotNull() & col(name).isNull()
        for name, data_type in FIELD_TYPES.items()
        if data_type in (BIGINT, INT)
    ]
    status = (
        when(expected_field_count.isNull(), "unknown_table")
        .when(
            col("payload").isNull() | (size("parts") != expected_field_count),
            "bad_shape",
        )
        .when(col("time").isNull(), "bad_time")
        .when(greatest(*invalid_number_flags), "bad_number")
        .otherwise(STATUS_OK)
    )
    is_ok = col("status") == STATUS_OK
    return parsed.withColumn("status", status).select(
        "line_id",
        "source_table",
        "ingested_at",
        "status",
        when(~is_ok, col("payload")).alias("payload"),
        *[when(is_ok, col(name)).alias(name) for name in FIELD_TYPES],
    )


def is_from_table(table: Table) -> Column:
    """Check whether a line was exported from ``table``."""
    return col("source_table") == table.name


def _get_export_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name in FIELD_TYPES]


def _raw_field(name: str) -> Column:
    field_by_table = [
        when(is_from_table(table), get("parts", _get_export_columns(table).index(name)))
        for table in EXPORTED_TABLES
        if name in table.columns
    ]
    return nullif(coalesce(*field_by_table), lit(NULL_MARKER))


def _typed(text: Column, data_type: DataType) -> Column:
    # Validate first: a cast alone would also accept padding, plus signs, decimals and other timestamp formats.
    return (
        when(text.rlike(PATTERNS[data_type]), text.try_cast(data_type))
        if data_type in PATTERNS
        else text
    )
