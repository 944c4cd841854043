"""Tests for the command-line interface."""

import json
import shlex
import uuid

import pytest

from tallywatch import cli
from tallywatch.sources.schemas import FEED
from tallywatch.streaming.landing import LandingZone
from tallywatch.streaming.running import DeduplicatedKpis
from tallywatch.streaming.windows import FeedSessions
from tests.builders import make_action, parse_time, make_df, write_source

VIEWS = [make_action(1, "2024-01-09 10:00"), make_action(1, "2024-01-10 10:00")]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(shlex.split(command))


@pytest.fixture
def source(tmp_path):
    return write_source(tmp_path / "source", feed_actions=VIEWS)


def test_named_query_writes_output(spark, run, source, target):
    run(f"query --name feed_kpis --source {source} --output {target}")
    assert spark.read.parquet(target).count() == 2


def test_ad_hoc_sql_prints_result(run, source, capsys):
    run(
        f"sql --source {source} --statement 'SELECT count(*) * 21 AS n FROM feed_actions'"
    )
    assert "42" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, run, target, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    landing.deliver(FEED, make_df(spark, FEED.schema, VIEWS))
    run(
        f"stream --job deduplicated-kpis --landing {tmp_path}/landing --target {target}"
    )
    assert DeduplicatedKpis(landing, target).result().count() == 2


def test_heartbeat_closes_last_session(spark, run, target, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    landing.deliver(FEED, make_df(spark, FEED.schema, VIEWS))
    run(f"heartbeat --landing {tmp_path}/landing --run-time 2024-01-10T10:35")
    run(
        f"stream --job feed-sessions --landing {tmp_path}/landing --target {target} --lateness 60"
    )
    assert FeedSessions(landing, target).result().count() == 2


def test_stream_rejects_unsupported_option(run):
    with pytest.raises(SystemExit, match="takes no --lateness"):
        run("stream --job mart-upsert --landing a --target b --lateness 60")


def test_timestamps_with_offset_are_converted_to_utc():
    assert cli.utc_time("2024-01-10T02:00+03:00") == parse_time("2024-01-09 23:00")
    assert cli.utc_time("2024-01-09 23:00") == parse_time("2024-01-09 23:00")


def test_job_requires_run_time(run, capsys):
    with pytest.raises(SystemExit):
        run("alerts --source a --target b")
    assert "--run-time" in capsys.readouterr().err
