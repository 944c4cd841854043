"""Data quality checks for the event tables: invalid values, duplicates and late arrivals."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    to_date,
    when,
)

from tallywatch.functions.clock import (
    BUCKET,
    DAY,
    HOUR,
    bucket_start,
    has_valid_event_time,
    seconds_between,
)
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import is_like, is_view

VALID_AGE_RANGE = (1, 110)

# Deadlines for the previous day's report and load, as offsets from midnight.
REPORT_DEADLINE = timedelta(hours=8)
LOAD_DEADLINE = timedelta(hours=16, minutes=20)

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
DELAY_ACCURACY = 5_000


def _common_rules() -> dict[str, Column]:
    return {
        "null_user": col("user_id").isNull(),
        "clock_ahead": col("time") > col("ingested_at"),
        "clock_unset": ~has_valid_event_time(),
    }


def feed_rules() -> dict[str, Column]:
    """Return failure conditions for feed rows, keyed by rule name. A null result counts as a pass."""
    is_os_missing = col("os").isNull() | (col("os") == "")
    return _common_rules() | {
        "odd_action": col("action").isNull() | ~(is_view() | is_like()),
        "missing_attribute": is_os_missing
        | col("gender").isNull()
        | col("age").isNull(),
        "odd_age": ~col("age").between(*VALID_AGE_RANGE),
    }


def message_rules() -> dict[str, Column]:
    """Return failure conditions for messages, keyed by rule name. A null result counts as a pass."""
    return _common_rules() | {
        "null_receiver": col("receiver_id").isNull(),
        "to_self": col("user_id") == col("receiver_id"),
    }


def get_invalid_rows(events: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row that fails any rule once, adding ``failed_rules`` and ``arrival_date``."""
    failures = [when(condition, name) for name, condition in rules.items()]
    return events.filter(coalesce(*failures).isNotNull()).withColumns(
        {
            "failed_rules": array_compact(array(*failures)),
            "arrival_date": to_date("ingested_at"),
        }
    )


def count_rule_failures(events: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count total and failed rows per arrival date and rule, including rules with no failures."""
    counts = events.groupBy(to_date("ingested_at").alias("arrival_date")).agg(
        count("*").alias("total_rows"),
        *[count_if(condition).alias(name) for name, condition in rules.items()],
    )
    by_rule = counts.unpivot(
        ["arrival_date", "total_rows"], list(rules), "rule", "failed_rows"
    )
    return by_rule.select("arrival_date", "rule", "total_rows", "failed_rows")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``ingested_at``, keeping the earliest arrival and counting ``copies``."""
    dedup_keys = [name for name in events.columns if name != "ingested_at"]
    return events.groupBy(*dedup_keys).agg(
        F.min("ingested_at").alias("ingested_at"), count("*").alias("copies")
    )


def _compute_arrival_delays(feed: DataFrame, messages: DataFrame) -> DataFrame:
    delay = seconds_between("time", "ingested_at").alias("delay")
    return union_by_name(
        events.select(lit(source).alias("source"), "time", "ingested_at", delay)
        for source, events in (("feed", feed), ("messenger", messages))
    )


def count_late_arrivals(
    feed: DataFrame,
    messages: DataFrame,
    report_due: timedelta = REPORT_DEADLINE,
    load_due: timedelta = LOAD_DEADLINE,
) -> DataFrame:
    """Count rows per source and day that arrived after the alert, report and load deadlines."""
    ingested_at = col("ingested_at")
    late_conditions = {
        "after_bucket": ingested_at - col("ts") > BUCKET,
        "after_report": col("since_midnight") > DAY + report_due,
        "after_load": col("since_midnight") > DAY + load_due,
    }
    return (
        _compute_arrival_delays(feed, messages)
        .withColumns({"ts": bucket_start("time"), "event_date": to_date("time")})
        .withColumn("since_midnight", ingested_at - bucket_start("time", DAY))
        .groupBy("source", "event_date")
        .agg(
            count("*").alias("total_rows"),
            *[
                count_if(is_late).alias(name)
                for name, is_late in late_conditions.items()
            ],
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def estimate_delay_quantiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate ingestion delay quantiles per source and arrival hour, using bounded-size sketches."""
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), DELAY_ACCURACY
    )
    return (
        _compute_arrival_delays(feed, messages)
        .groupBy("source", bucket_start("ingested_at", HOUR).alias("arrival_hour"))
        .agg(
            count("*").alias("total_rows"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )
