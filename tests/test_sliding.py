"""Tests that sliding windows keep state and task sizes small regardless of sender or receiver skew."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from tallywatch.functions.clock import MICROSECOND
from tallywatch.plans import streams_sql
from tallywatch.sources.schemas import MESSAGES
from tallywatch.sources.scratch import cached
from tallywatch.sources.tables import DayTable
from tallywatch.streaming.answers import UnansweredMessages
from tallywatch.streaming.landing import LandingZone
from tallywatch.streaming.windows import SenderBursts
from tests.builders import MINUTE, parse_time, make_df, make_message, write_source
from tests.comparison import assert_matches_sql, assert_rows

TEN_AM = parse_time("2024-01-09 10:00")
BULK_MESSAGES = [make_message(0, receiver, TEN_AM) for receiver in range(1, 10_001)]


@pytest.fixture
def landing(spark, tmp_path):
    """Return a landing zone with the bulk messages in a single file, which produces three chunks."""
    landing = LandingZone(spark, str(tmp_path / "landing"))
    landing.deliver(
        MESSAGES, make_df(spark, MESSAGES.schema, BULK_MESSAGES).coalesce(1)
    )
    return landing


def count_state_entries(job, query_name):
    return job.spark.read.load(
        f"{job.target}/checkpoints/{query_name}", "statestore"
    ).count()


def test_pending_messages_are_chunked_and_replies_match_across_chunks(
    spark, landing, target
):
    job = UnansweredMessages(landing, target)
    job.run()
    assert count_state_entries(job, "unanswered_messages") == 3 * 5

    replies = [
        make_message(sender, 0, TEN_AM + 60 * MINUTE) for sender in range(1, 10_001, 4)
    ]
    landing.deliver(MESSAGES, make_df(spark, MESSAGES.schema, replies))
    landing.heartbeat(TEN_AM + 240 * MINUTE)
    job.run()
    assert_rows(
        job.result(),
        [(TEN_AM, 10_000, 7_500, 0.75), (TEN_AM + 60 * MINUTE, 2_500, 2_500, 1.0)],
    )


def test_input_is_repartitioned_before_window_expansion(landing, target, capsys):
    (query,) = UnansweredMessages(landing, target).start()
    query.awaitTermination()
    query.explain()
    assert re.search("Expand.*Exchange", capsys.readouterr().out, re.DOTALL)


def test_windows_in_same_hour_share_reply_rows(landing, target, monkeypatch):
    reply_counts = []

    def cached_spy(reduced_df):
        reply_counts.append(reduced_df.persist().filter("sent_at IS NULL").count())
        return cached(reduced_df)

    monkeypatch.setattr("tallywatch.streaming.answers.cached", cached_spy)
    landing.heartbeat(TEN_AM + 240 * MINUTE)
    job = UnansweredMessages(landing, target)
    job.run()
    assert sum(reply_counts) == 2 * len(BULK_MESSAGES)
    assert_rows(job.result(), [(TEN_AM, 10_000, 10_000, 1.0)])


def test_unanswered_messages_match_sql_for_edge_cases_at_bucket_and_hour_boundaries(
    spark, tmp_path, target
):
    # Synthetic messages with duplicates, null users, self-messages and late arrivals.
    rng, users = random.Random(0), [None, *range(6)]
    timestamps = [
        TEN_AM + 15 * n * MINUTE + offset * MICROSECOND
        for n in range(24)
        for offset in (-1, 0, 1)
    ]
    delays = [0 * MINUTE, MINUTE, 30 * MINUTE, 31 * MINUTE]
    messages = [
        make_message(
            *rng.choices(users, k=2), rng.choice(timestamps), rng.choice(delays)
        )
        for _ in range(400)
    ]
    source = write_source(
        tmp_path / "source", message_actions=[*messages, *messages[::5]]
    )
    result = UnansweredMessages(
        LandingZone(spark, str(tmp_path / "own")), target
    ).replay(source, deliveries=4)
    assert_matches_sql(result, streams_sql.STREAM_UNANSWERED_MESSAGES, source)


def test_bulk_messages_are_chunked_and_receivers_deduplicated_across_chunks(
    spark, landing, target
):
    job = SenderBursts(landing, target)
    job.run()
    assert count_state_entries(job, "sender_bursts") == 3 * 4

    landing.deliver(
        MESSAGES,
        make_df(
            spark, MESSAGES.schema, [*BULK_MESSAGES[::2], make_message(0, None, TEN_AM)]
        ),
    )
    landing.heartbeat(TEN_AM + 240 * MINUTE)
    job.run()
    assert_rows(
        job.result(), [(0, TEN_AM - 15 * n * MINUTE, 10_000, 15_001) for n in range(4)]
    )


def test_batch_retry_after_upsert_does_not_duplicate_bursts(
    landing, target, monkeypatch
):
    original_upsert = DayTable.upsert_days

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    landing.heartbeat(TEN_AM + 240 * MINUTE)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DayTable, "upsert_days", upsert_then_fail)
        SenderBursts(landing, target).run()
    job = SenderBursts(landing, target)
    job.run()
    assert_rows(
        job.result(), [(0, TEN_AM - 15 * n * MINUTE, 10_000, 10_000) for n in range(4)]
    )
