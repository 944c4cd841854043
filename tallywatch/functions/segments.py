"""Segment expressions. A segment is a user attribute and value, such as ``os = iOS``, stored as two strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, struct

DIMENSIONS = ("os", "gender", "age")
SEGMENT_COLUMNS = ("dimension", "dimension_value")
UNKNOWN = "unknown"


def segment_value(attribute: str) -> Column:
    """Cast an attribute to its string segment value, replacing null with ``UNKNOWN``."""
    return coalesce(col(attribute).cast("string"), lit(UNKNOWN))


def segment_array(dimensions: Sequence[str] = DIMENSIONS) -> Column:
    """Return a row's segments as an array of ``(dimension, dimension_value)`` structs."""
    segments = [
        struct(
            lit(name).alias("dimension"), segment_value(name).alias("dimension_value")
        )
        for name in dimensions
    ]
    return array(*segments)
