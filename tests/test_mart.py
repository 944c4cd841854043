"""Tests for data mart loading, backfill and reconciliation."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallywatch.jobs.mart import backfill, load_yesterday, refresh_late_days
from tallywatch.operators.activity import Population
from tallywatch.operators.mart import build_mart_rows, reconcile
from tallywatch.sources.inputs import read_events
from tallywatch.sources.mart import copy_mart, open_mart
from tallywatch.sources.schemas import MART, MEASURES
from tests.builders import make_action, parse_time, make_df, make_message, write_source
from tests.comparison import assert_rows

DAY = date(2024, 1, 9)
RUN_TIME = parse_time("2024-01-10 16:20")

FEED_ROWS = [
    make_action(1, "2024-01-08 23:59:59"),
    make_action(1, "2024-01-09 00:00"),
    make_action(1, "2024-01-09 10:00"),
    make_action(1, "2024-01-09 10:14:59", "like"),
    make_action(2, "2024-01-09 10:05", os="Android", gender=0, age=30),
    make_action(2, "2024-01-09 10:15", os="iOS", gender=0, age=30),
    make_action(5, "2024-01-09 10:30", "like", gender=0, age=30),
    make_action(3, "2024-01-09 23:59:59", os="Android"),
    make_action(1, "2024-01-10 00:00"),
]
MESSAGE_ROWS = [
    make_message(1, 2, "2024-01-09 10:01"),
    make_message(1, 2, "2024-01-09 10:02"),
    make_message(2, 1, "2024-01-09 10:03"),
    make_message(3, 1, "2024-01-09 10:31"),
    make_message(1, 4, "2024-01-09 10:45"),
]

# User 2 has two OS values and is counted twice; user 3 received no messages; user 4 has no feed events.
EVERYONE = [
    (DAY, "age", "20", 3, 1, 2, 4, 2, 3),
    (DAY, "age", "30", 2, 1, 4, 2, 2, 2),
    (DAY, "age", "unknown", 0, 0, 1, 0, 1, 0),
    (DAY, "gender", "0", 2, 1, 4, 2, 2, 2),
    (DAY, "gender", "1", 3, 1, 2, 4, 2, 3),
    (DAY, "gender", "unknown", 0, 0, 1, 0, 1, 0),
    (DAY, "os", "Android", 2, 0, 2, 2, 1, 2),
    (DAY, "os", "iOS", 3, 2, 4, 4, 3, 3),
    (DAY, "os", "unknown", 0, 0, 1, 0, 1, 0),
]
FEED_USERS = [
    (DAY, "age", "20", 3, 1, 2, 3, 2, 2),
    (DAY, "age", "30", 2, 1, 4, 2, 2, 2),
    (DAY, "gender", "0", 2, 1, 4, 2, 2, 2),
    (DAY, "gender", "1", 3, 1, 2, 3, 2, 2),
    (DAY, "os", "Android", 2, 0, 2, 1, 1, 1),
    (DAY, "os", "iOS", 3, 2, 4, 4, 3, 3),
]


def make_stale_rows(*days):
    return [(date(2024, 1, day), "os", "Gone", 9, 9, 9, 9, 9, 9) for day in days]


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        feed_actions=FEED_ROWS,
        message_actions=MESSAGE_ROWS,
        summarized_metrics=make_stale_rows(2, 2, 5, 9),
    )


@pytest.mark.parametrize(
    ("population", "expected"),
    [(Population.EVERYONE, EVERYONE), (Population.FEED_USERS, FEED_USERS)],
)
def test_load_writes_previous_day_idempotently(
    spark, source, target, population, expected
):
    for _ in range(2):
        assert_rows(
            load_yesterday(spark, source, target, RUN_TIME, population), expected
        )


def test_approximate_contact_counts_are_exact_at_low_cardinality(spark, source, target):
    assert_rows(
        load_yesterday(spark, source, target, RUN_TIME, estimate=True), EVERYONE
    )


def test_load_supports_append_mode(spark, source, target):
    load_yesterday(spark, source, target, RUN_TIME)
    assert_rows(
        load_yesterday(spark, source, target, RUN_TIME, append=True), EVERYONE * 2
    )


def test_load_preserves_other_partitions(spark, source, target):
    copy_mart(spark, source, target)
    assert_rows(
        load_yesterday(spark, source, target, RUN_TIME),
        EVERYONE + make_stale_rows(2, 2, 5),
    )


def test_backfill_clears_partitions_without_events(spark, source, target):
    copy_mart(spark, source, target)
    for _ in range(2):
        assert_rows(
            backfill(spark, source, target, date(2024, 1, 3), date(2024, 1, 7)),
            make_stale_rows(2, 2, 9),
        )


def test_failed_upsert_preserves_existing_partition(spark, source, target):
    load_yesterday(spark, source, target, RUN_TIME)
    mart = open_mart(spark, target)
    failing_expr = when(col("dimension") == "os", raise_error("lost")).otherwise(
        col("views") + 1
    )
    with pytest.raises(PySparkException):
        mart.upsert_days(mart.read().withColumn("views", failing_expr))
    assert_rows(mart.read(), EVERYONE)


def test_totals_match_across_dimensions(spark, awkward_source):
    totals_df = (
        build_mart_rows(*read_events(spark, awkward_source))
        .groupBy("event_date", "dimension")
        .sum(*MEASURES)
    )
    assert totals_df.drop("dimension").distinct().count() * 3 == totals_df.count()


def test_any_feed_column_can_be_a_dimension(spark, source):
    assert_rows(
        build_mart_rows(*read_events(spark, source), dimensions=["post_id"]).filter(
            col("event_date") == DAY
        ),
        [
            (DAY, "post_id", "1", 5, 2, 4, 5, 3, 4),
            (DAY, "post_id", "unknown", 0, 0, 1, 0, 1, 0),
        ],
    )


def test_reconcile_classifies_equal_differing_missing_and_extra_rows(spark):
    equal, duplicated, missing, extra = EVERYONE[:4]
    stored_df = make_df(spark, MART.schema, [equal, duplicated, duplicated, extra])
    reconciled_df = reconcile(
        stored_df, make_df(spark, MART.schema, [equal, duplicated, missing])
    )
    assert_rows(
        reconciled_df.select("dimension_value", "status", "messages_received_diff"),
        [
            ("20", "equal", 0),
            ("30", "differs", 4),
            ("unknown", "missing", -1),
            ("0", "extra", 4),
        ],
    )
