"""Tests for the daily reports and their KPI cards."""

from datetime import date, timedelta

import pytest

from tallywatch.functions.segments import DIMENSIONS
from tallywatch.jobs.mart import load_yesterday
from tallywatch.jobs.reports import (
    feed_report,
    load_and_chart,
    messenger_report,
    replay_reports,
)
from tallywatch.operators.kpis import compute_messenger_kpis
from tallywatch.sources.inputs import read_input
from tallywatch.sources.schemas import MART
from tests.builders import make_action, parse_time, make_message, write_source
from tests.comparison import assert_rows

RUN_TIME = parse_time("2024-01-10 08:00")
THIRD, EIGHTH = date(2024, 1, 3), date(2024, 1, 8)


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        feed_actions=[
            make_action(1, "2024-01-02 23:59:59"),
            make_action(1, "2024-01-03 00:00", "like"),
            make_action(1, "2024-01-08 10:00"),
            make_action(1, "2024-01-08 10:01", "like"),
            make_action(None, "2024-01-08 11:00"),
            make_action(2, "2024-01-08 12:00", delay=timedelta(days=1)),
            make_action(1, "2024-01-10 00:00"),
        ],
        message_actions=[make_message(1, 2, "2024-01-08 10:00")],
        summarized_metrics=[
            (THIRD, dimension, "x", 0, 0, 9, 8, 3, 2) for dimension in DIMENSIONS
        ],
        job_runs=[
            (3, "report", RUN_TIME, 1, parse_time("2024-01-09 08:00"), None),
            (2, "report", RUN_TIME, 1, RUN_TIME, ""),
            (1, "report", RUN_TIME, 2, RUN_TIME, "team"),
        ],
    )


def test_messenger_report_reads_loaded_mart(spark, source, target):
    load_yesterday(spark, source, target, parse_time("2024-01-09 16:20"))
    series = messenger_report(spark, source, target, RUN_TIME, mart_folder=target)
    assert_rows(series, [(EIGHTH, 1, 1, 1, 1, 1.0, 2, True, 50.0, 50.0, 100.0)])


def test_summing_all_dimensions_triples_totals_but_not_the_ratio(spark, source):
    kpis = compute_messenger_kpis(
        read_input(spark, source, MART), THIRD, dimension=None
    )
    assert_rows(kpis, [(THIRD, 27, 24, 9, 6, 2 / 3)])


def test_load_and_chart_is_idempotent(spark, source, target):
    first_run_rows = load_and_chart(spark, source, target, RUN_TIME).collect()
    assert len({(row.report, row.metric) for row in first_run_rows}) == 9
    assert_rows(load_and_chart(spark, source, target, RUN_TIME), first_run_rows)
