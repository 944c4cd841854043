"""Schema definitions and schema validation for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()

FEED_MEASURES = ("views", "likes")
MESSAGE_MEASURES = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
MEASURES = FEED_MEASURES + MESSAGE_MEASURES
MART_KEY = ("event_date", "dimension", "dimension_value")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


@dataclass(frozen=True)
class Table:
    """A table's name and required schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def path(self, base_dir: str) -> str:
        """Return the path of the table's Parquet file or directory under ``base_dir``."""
        return f"{base_dir}/{self.name}.parquet"

    def without(self, *names: str) -> "Table":
        """Return a copy of this table definition without the given columns."""
        return Table(
            self.name,
            StructType([field for field in self.schema if field.name not in names]),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and select the declared columns; raise :class:`SchemaError` listing any mismatches."""
        actual_types = {field.name: field.dataType for field in df.schema}
        errors = []
        for field in self.schema:
            expected = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {field.name} ({expected}) is missing")
            elif actual_types[field.name] != field.dataType:
                errors.append(
                    f"column {field.name} is {actual_types[field.name].simpleString()}, not {expected}"
                )
        if errors:
            raise SchemaError(
                f"{self.name} does not match its schema: {'; '.join(errors)}"
            )
        return df.select(*self.columns)

    def adapt(self, df: DataFrame) -> DataFrame:
        """Cast integer columns to their declared types and add defaults for missing optional columns.

        ``post_id`` defaults to null, and ``ingested_at`` defaults to the event time (no ingestion lag).
        """
        defaults = {"post_id": lit(None).cast(BIGINT), "ingested_at": col("time")}
        missing_columns = {
            name: defaults[name]
            for name in {*self.columns} & defaults.keys() - {*df.columns}
        }
        integer_columns = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        }
        cast_columns = {
            field.name: col(field.name).cast(field.dataType)
            for field in self.schema
            if field.name in integer_columns
            and isinstance(field.dataType, IntegralType)
        }
        return df.withColumns(missing_columns | cast_columns)


FEED = Table(
    "feed_actions",
    build_schema(
        user_id=BIGINT,
        time=TIME,
        action=STRING,
        os=STRING,
        gender=INT,
        age=INT,
        post_id=BIGINT,
        ingested_at=TIME,
    ),
)
ACTIONS = FEED.without("os", "gender", "age", "post_id")
MESSAGES = Table(
    "message_actions",
    build_schema(user_id=BIGINT, receiver_id=BIGINT, time=TIME, ingested_at=TIME),
)
EXPORT_LINES = Table(
    "export_lines",
    build_schema(line_id=BIGINT, source_table=STRING, ingested_at=TIME, payload=STRING),
)
MART = Table(
    "summarized_metrics",
    build_schema(
        event_date=DATE,
        dimension=STRING,
        dimension_value=STRING,
        **dict.fromkeys(MEASURES, BIGINT),
    ),
)
JOB_RUNS = Table(
    "job_runs",
    build_schema(
        run_id=BIGINT,
        job_name=STRING,
        scheduled_at=TIME,
        attempt=INT,
        started_at=TIME,
        chat=STRING,
    ),
)
ALERT_RULES = Table(
    "alert_rules",
    build_schema(
        rule_id=BIGINT,
        metric=STRING,
        dimension=STRING,
        dimension_value=STRING,
        iqr_factor=DOUBLE,
        window_rows=INT,
        chat=STRING,
    ),
)
INCIDENTS = Table(
    "incidents",
    build_schema(
        incident_id=BIGINT,
        started_at=TIME,
        ended_at=TIME,
        kind=STRING,
        os=STRING,
        note=STRING,
    ),
)

TABLES = (FEED, MESSAGES, EXPORT_LINES, MART, JOB_RUNS, ALERT_RULES, INCIDENTS)
