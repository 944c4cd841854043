"""Tests for export ingestion, event compaction and validation, and profile updates."""

import shutil
from datetime import date, timedelta

import pytest

from tallywatch.functions.periods import Period
from tallywatch.jobs.ingest import (
    ExportTables,
    compact_feed,
    ingest_exports,
    profile_quality,
)
from tallywatch.jobs.profiles import update_profiles
from tallywatch.sources.inputs import read_feed, read_input, read_messages
from tallywatch.sources.schemas import EXPORT_LINES, FEED
from tests.builders import MINUTE, make_action, parse_time, make_message, write_source
from tests.comparison import assert_rows

ARRIVAL_TIME = parse_time("2024-01-31 08:00")

# Synthetic data; all but the first three lines are deliberately malformed.
RAW_LINE_ROWS = [
    (1, "feed_actions", ARRIVAL_TIME, "1\t2024-01-30 07:40:36\tview\t\t\\N\t20\t5"),
    (2, "message_actions", ARRIVAL_TIME, "1\t2\t2024-01-31 07:40:36"),
    (3, "message_actions", ARRIVAL_TIME, "1\t2\t2024-01-31 07:40:36"),
    (4, "stories", ARRIVAL_TIME, "1"),
    (5, "message_actions", ARRIVAL_TIME, "1,2,2024-01-31 07:40:36"),
    (6, "message_actions", ARRIVAL_TIME, "x\t2\t2024-02-30 07:40:36"),
    (7, "message_actions", ARRIVAL_TIME, "x\t2\t2024-01-31 07:40:36"),
]

PROFILES = [
    (
        1,
        parse_time("2024-01-01 10:00"),
        parse_time("2024-01-04"),
        2,
        0,
        1,
        0,
        "iOS",
        1,
        19,
    ),
    (2, None, None, 0, 0, 0, 1, None, None, None),
]


def test_ingest_is_idempotent_and_routes_each_line_to_one_table(
    spark, tmp_path, target
):
    source = write_source(tmp_path / "source", export_lines=RAW_LINE_ROWS)
    ExportTables(spark, target).load(
        read_input(spark, source, EXPORT_LINES).filter("line_id IN (2, 5)")
    )
    for _ in range(2):
        ingest_exports(spark, source, target)

    assert_rows(
        read_feed(spark, target),
        [(1, parse_time("2024-01-30 07:40:36"), "view", "", None, 20, 5, ARRIVAL_TIME)],
    )
    assert_rows(
        read_messages(spark, target),
        [(1, 2, parse_time("2024-01-31 07:40:36"), ARRIVAL_TIME)] * 2,
    )
    statuses = ["unknown_table", "bad_shape", "bad_time", "bad_number"]
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/exports"),
        [
            (*line, status, ARRIVAL_TIME.date())
            for line, status in zip(RAW_LINE_ROWS[3:], statuses)
        ],
    )


def test_retry_does_not_commit_orphaned_files_from_killed_load(spark, tmp_path, target):
    source = write_source(tmp_path / "source", export_lines=RAW_LINE_ROWS)
    scratch_dir = str(tmp_path / "elsewhere")
    ingest_exports(spark, source, scratch_dir)
    # Output from completed tasks is staged here until the job commits.
    shutil.copytree(
        FEED.path(scratch_dir), f"{FEED.path(target)}/_temporary/0/task_0_0001_m_000000"
    )
    ingest_exports(spark, source, target)
    assert read_feed(spark, target).count() == 1


def test_compaction_preserves_row_count_in_copies_column(spark, awkward_source, target):
    compacted_rows = compact_feed(spark, awkward_source, target).collect()
    assert (
        sum(row.copies for row in compacted_rows)
        == read_feed(spark, awkward_source).count()
    )
    assert_rows(compact_feed(spark, awkward_source, target), compacted_rows)

    day = date(2024, 1, 29)
    day_df = read_feed(spark, target, Period.of_days(day, day))
    assert_rows(day_df, [row[:-1] for row in compacted_rows if row.time.date() == day])


def test_compaction_runs_incrementally_by_day(spark, tmp_path, target):
    feed_rows = [make_action(1, f"2024-01-0{day}") for day in (1, 2, 2, 3, 4)]
    source = write_source(tmp_path / "source", feed_actions=feed_rows)
    compact_feed(spark, source, target, parse_time("2024-01-03 05:00"))
    assert_rows(
        compact_feed(spark, source, target, parse_time("2024-01-04 05:00")),
        [(*feed_rows[1], 2), (*feed_rows[3], 1)],
    )


def test_compaction_rejects_same_source_and_target(spark, tmp_path):
    source = write_source(tmp_path)
    with pytest.raises(ValueError, match="must differ"):
        compact_feed(spark, source, f"{source}/")


def test_invalid_rows_are_quarantined_once_with_failed_rules(spark, tmp_path, target):
    feed_rows = [
        make_action(1, ARRIVAL_TIME),
        make_action(None, ARRIVAL_TIME, "View", age=111, delay=-MINUTE),
    ]
    message_rows = [make_message(1, 2, ARRIVAL_TIME), make_message(3, 3, ARRIVAL_TIME)]
    source = write_source(
        tmp_path / "source", feed_actions=feed_rows, message_actions=message_rows
    )
    for _ in range(2):
        profile_quality(spark, source, target)

    def read_failed_rules(name):
        return [
            row.failed_rules
            for row in spark.read.parquet(f"{target}/quarantine/{name}").collect()
        ]

    assert read_failed_rules("feed") == [
        ["null_user", "clock_ahead", "odd_action", "odd_age"]
    ]
    assert read_failed_rules("messenger") == [["to_self"]]


@pytest.fixture
def profile_source(tmp_path):
    feed_rows = [
        make_action(1, "2024-01-02 10:00", os="iOS", age=None),
        make_action(
            1, "2024-01-01 10:00", os="Android", age=19, delay=timedelta(days=3)
        ),
    ]
    return write_source(
        tmp_path / "source",
        feed_actions=feed_rows,
        message_actions=[make_message(1, 2, "2024-01-04")],
    )


def test_late_events_fill_profile_nulls_without_overwriting_newer_values(
    spark, profile_source, target
):
    for run_time in ("2024-01-03", "2024-01-05", "2024-01-05", "2024-01-03"):
        profiles_df = update_profiles(
            spark, profile_source, target, parse_time(run_time)
        )
    assert_rows(profiles_df, PROFILES)
