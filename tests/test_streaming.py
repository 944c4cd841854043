"""Tests for streaming jobs across restarts. Each ``step`` call restarts the job from its checkpoint."""

import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallywatch.plans import streams_sql
from tallywatch.sources.schemas import FEED, TABLES
from tallywatch.streaming.alerts import AnomalyAlerts
from tallywatch.streaming.answers import UnansweredMessages
from tallywatch.streaming.exports import ExportIngest
from tallywatch.streaming.landing import LandingZone
from tallywatch.streaming.running import BucketMetrics, DeduplicatedKpis, MartUpsert
from tallywatch.streaming.windows import ClosedBuckets, FeedSessions, SenderBursts
from tests.builders import MINUTE, make_action, parse_time, make_df, make_message
from tests.comparison import assert_matches_sql, assert_rows

DAY = date(2024, 1, 9)


def timestamp_at(time):
    return parse_time(f"{DAY} {time}")


TEN_AM = timestamp_at("10:00")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def step(spark, landing, target):
    """Write any rows and heartbeat to the landing zone, run a new job instance, and return its result."""

    def run_step(job_factory, heartbeat=None, **rows_by_table):
        for table in TABLES:
            if table.name in rows_by_table:
                landing.deliver(
                    table, make_df(spark, table.schema, rows_by_table[table.name])
                )
        if heartbeat:
            landing.heartbeat(heartbeat)
        job = job_factory(landing, target)
        job.run()
        return job.result()

    return run_step


def test_late_event_updates_its_bucket(step):
    assert step(BucketMetrics, feed_actions=[make_action(1, TEN_AM)]).isEmpty()
    assert_rows(
        step(BucketMetrics, message_actions=[make_message(9, 1, TEN_AM)]),
        [(TEN_AM, 1, 1, 0, 0.0, 1)],
    )
    late = [
        make_action(1, TEN_AM, "like", delay=timedelta(days=9)),
        make_action(2, TEN_AM, delay=timedelta(days=9)),
    ]
    assert_rows(step(BucketMetrics, feed_actions=late), [(TEN_AM, 2, 2, 1, 0.5, 1)])


def test_batch_retry_after_ledger_write_does_not_double_count(step, monkeypatch):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BucketMetrics.kept, "figures", fail)
        step(
            BucketMetrics,
            feed_actions=[make_action(1, TEN_AM)],
            message_actions=[make_message(1, 2, TEN_AM)],
        )
    assert_rows(step(BucketMetrics), [(TEN_AM, 1, 1, 0, 0.0, 1)])


@pytest.mark.parametrize(
    ("job", "total"),
    [
        (BucketMetrics, "sum(views)"),
        (DeduplicatedKpis, "sum(event_count)"),
        (MartUpsert, "sum(views) / 3"),
        (ExportIngest, "sum(line_count)"),
    ],
)
def test_files_with_month_old_modification_time_are_processed(
    spark, step, tmp_path, job, total
):
    def make_batch(row_id):
        # The export line is synthetic and intentionally truncated.
        return {
            "feed_actions": [make_action(row_id, TEN_AM)],
            "export_lines": [(row_id, "feed_actions", TEN_AM, "1")],
        }

    for row_id in (1, 2):
        step(job, **make_batch(row_id), message_actions=[make_message(1, 2, TEN_AM)])
    table = next(table for table in TABLES if table.name == job.inputs[0].name)
    staging_dir = tmp_path / "old"
    make_df(spark, table.schema, make_batch(3)[table.name]).write.parquet(
        str(staging_dir)
    )
    for file in staging_dir.iterdir():
        os.utime(file, (0, file.stat().st_mtime - timedelta(days=30).total_seconds()))
    staging_dir.rename(tmp_path / table.path("landing") / "old")
    assert step(job).selectExpr(total).first()[0] == 3


def test_events_are_deduplicated_across_restart(step):
    step(DeduplicatedKpis, feed_actions=[make_action(1, TEN_AM, os=None)] * 2)
    second_batch = [
        make_action(1, TEN_AM, os=None, delay=timedelta(days=400)),
        make_action(1, TEN_AM, "like"),
    ]
    assert_rows(
        step(DeduplicatedKpis, feed_actions=second_batch), [(DAY, 2, 1, 1, 1.0, 1)]
    )


def test_long_running_job_processes_each_new_batch(spark, landing, target):
    job = DeduplicatedKpis(landing, target)
    (query,) = job.start(every=timedelta(seconds=1))
    try:
        for user_id in (1, 2):
            landing.deliver(
                FEED, make_df(spark, FEED.schema, [make_action(user_id, TEN_AM)])
            )
            query.processAllAvailable()
            assert job.result().first().dau == user_id
    finally:
        query.stop()


def test_messages_are_reassigned_from_unknown_segment_when_feed_rows_arrive(step):
    messages = [make_message(1, 2, TEN_AM)]
    mart = step(MartUpsert, message_actions=messages)
    assert_rows(
        mart.filter("dimension = 'os'"), [(DAY, "os", "unknown", 0, 0, 1, 1, 1, 1)]
    )
    mart = step(
        MartUpsert,
        feed_actions=[make_action(1, TEN_AM), make_action(2, TEN_AM)],
        message_actions=messages,
    )
    assert_rows(mart.filter("dimension = 'os'"), [(DAY, "os", "iOS", 2, 0, 2, 2, 1, 1)])


def test_duplicate_export_line_is_loaded_once(step):
    # Synthetic lines; the second is intentionally truncated.
    valid_line = (
        1,
        "message_actions",
        timestamp_at("10:10"),
        "1\t2\t2024-01-09 10:00:00",
    )
    malformed_line = (2, "message_actions", timestamp_at("11:10"), "1\t2")
    step(ExportIngest, export_lines=[valid_line])
    assert_rows(
        step(ExportIngest, export_lines=[valid_line, malformed_line]),
        [
            ("message_actions", TEN_AM, "ok", 1),
            ("message_actions", timestamp_at("11:00"), "bad_shape", 1),
        ],
    )


def test_bucket_is_emitted_once_from_on_time_rows(spark, step, target):
    feed = [
        make_action(1, TEN_AM),
        make_action(7, timestamp_at("23:00"), delay=-timedelta(hours=13)),
    ]
    assert step(
        ClosedBuckets, feed_actions=feed, message_actions=[make_message(1, 2, TEN_AM)]
    ).isEmpty()
    on_time = make_action(2, TEN_AM, delay=30 * MINUTE)
    too_late = make_action(8, TEN_AM, delay=31 * MINUTE)
    closed = step(
        ClosedBuckets, timestamp_at("10:46"), feed_actions=[on_time, too_late]
    )
    assert_rows(closed, [(TEN_AM, 2, 2, 0, 0.0, 1)])
    assert_rows(
        spark.read.parquet(f"{target}/untimely_events").select("user_id"), [(7,), (8,)]
    )

    for operator_id in (0, 1):
        state = spark.read.load(
            f"{target}/checkpoints/closed_buckets", "statestore", operatorId=operator_id
        )
        assert state.filter(
            "key.window.start < TIMESTAMP '2024-01-09 10:15:00Z'"
        ).isEmpty()


def test_run_closes_state_stores_and_restart_recovers_rows_with_nulls(
    spark, step, target
):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    feed = [
        make_action(1, TEN_AM),
        make_action(None, TEN_AM),
        make_action(2, TEN_AM, None),
        make_action(None, TEN_AM, delay=31 * MINUTE),
    ]
    rows_by_table = {
        "feed_actions": feed,
        "message_actions": [make_message(None, None, TEN_AM)],
    }
    assert step(ClosedBuckets, **rows_by_table).isEmpty()
    assert step(ClosedBuckets, feed_actions=[]).isEmpty()
    assert_rows(
        step(ClosedBuckets, timestamp_at("10:46"), **rows_by_table),
        [(TEN_AM, 2, 2, 0, 0.0, 2)],
    )
    assert spark.read.parquet(f"{target}/untimely_events").count() == 2
    assert set(local_dir.glob("StateStoreId*")) <= existing_stores


def test_bucket_width_and_allowed_lateness_are_configurable(step):
    hourly_job = partial(ClosedBuckets, width=60 * MINUTE, lateness=120 * MINUTE)
    feed = [
        make_action(1, TEN_AM),
        make_action(2, timestamp_at("10:50"), delay=100 * MINUTE),
    ]
    closed = step(
        hourly_job,
        timestamp_at("13:01"),
        feed_actions=feed,
        message_actions=[make_message(1, 2, TEN_AM)],
    )
    assert_rows(closed, [(TEN_AM, 2, 2, 0, 0.0, 1)])


def test_bucket_stays_open_until_slower_stream_watermark_advances(step):
    feed = [make_action(1, TEN_AM), make_action(1, timestamp_at("15:00"))]
    messages = [make_message(1, 2, TEN_AM)]
    assert step(ClosedBuckets, feed_actions=feed, message_actions=messages).isEmpty()
    assert_rows(
        step(ClosedBuckets, timestamp_at("15:00"), message_actions=messages),
        [(TEN_AM, 1, 1, 0, 0.0, 2)],
    )


def test_out_of_order_event_merges_two_open_sessions(step):
    assert step(
        FeedSessions,
        feed_actions=[make_action(1, TEN_AM), make_action(1, timestamp_at("11:00"))],
    ).isEmpty()
    out_of_order_event = make_action(
        1, timestamp_at("10:30"), "like", delay=30 * MINUTE
    )
    after_gap = timestamp_at("11:30:00.000001")
    assert_rows(
        step(
            FeedSessions,
            timestamp_at("13:00"),
            feed_actions=[out_of_order_event, make_action(1, after_gap)],
        ),
        [
            (1, TEN_AM, timestamp_at("11:00"), 3, 2, 1),
            (1, after_gap, after_gap, 1, 1, 0),
        ],
    )


def test_pending_messages_are_matched_to_replies_after_restart(step):
    messages = [
        make_message(*pair, timestamp_at("10:14"))
        for pair in [(1, 2), (1, 2), (1, 3), (1, 4), (4, 1)]
    ]
    assert step(
        UnansweredMessages, timestamp_at("11:43"), message_actions=messages
    ).isEmpty()
    replies = [
        make_message(2, 1, timestamp_at("11:14"), 30 * MINUTE),
        make_message(3, 1, timestamp_at("11:14:01"), 30 * MINUTE),
    ]
    assert_rows(
        step(UnansweredMessages, timestamp_at("11:46"), message_actions=replies),
        [(TEN_AM, 5, 3, 0.6)],
    )


def test_burst_is_counted_across_restart(step):
    step(
        SenderBursts,
        message_actions=[
            make_message(1, receiver, TEN_AM) for receiver in [*range(6), None]
        ],
    )
    second_batch = [
        make_message(1, receiver, timestamp_at("10:45")) for receiver in range(4, 10)
    ]
    assert_rows(
        step(SenderBursts, timestamp_at("14:00"), message_actions=second_batch),
        [(1, TEN_AM, 10, 13)],
    )


def test_alerts_are_independent_of_batch_boundaries(landing, target, awkward_source):
    alerts = AnomalyAlerts(
        landing, target, until=parse_time("2024-01-30 16:15")
    ).replay(awkward_source, deliveries=8)
    assert_matches_sql(alerts, streams_sql.STREAM_ANOMALY_ALERTS, awkward_source)


def test_replay_splits_large_history_into_more_batches(
    spark, landing, target, awkward_source, tmp_path
):
    original_conf = spark.conf.getAll
    job = DeduplicatedKpis(landing, target)
    job.rows_per_core = 200
    job.replay(awkward_source, deliveries=1)
    assert len(list((tmp_path / FEED.path("landing")).iterdir())) == 2
    assert spark.conf.getAll == original_conf
