"""Tests comparing sketch and bootstrap estimates with exact or reference results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, when

from tallywatch.functions.clock import DAY, time_literal
from tallywatch.jobs.audience import sketch_audience
from tallywatch.operators import sketches
from tallywatch.operators.activity import estimate_message_activity
from tallywatch.operators.inference import bootstrap_ctr_intervals
from tallywatch.operators.quality import DELAY_QUANTILES, estimate_delay_quantiles
from tallywatch.plans import usage
from tallywatch.sources.inputs import read_events, read_feed
from tallywatch.sources.schemas import FEED
from tests.builders import make_action, parse_time, make_df
from tests.comparison import assert_rows

START = parse_time("2024-01-01")


def test_high_cardinality_receiver_estimate_is_within_five_percent(spark):
    receivers_df = spark.range(200_000).toDF("receiver_id")
    messages_df = receivers_df.withColumns(
        {"user_id": lit(-1).cast("bigint"), "time": time_literal(START)}
    )
    sender = estimate_message_activity(messages_df).filter("user_id = -1").first()
    assert (sender.messages_sent, sender.messages_received, sender.users_received) == (
        200_000,
        0,
        0,
    )
    assert sender.users_sent == pytest.approx(200_000, rel=0.05)


def test_small_audiences_are_counted_exactly(spark, awkward_source, target):
    users = defaultdict(set)
    for row in read_feed(spark, awkward_source).filter("user_id IS NOT NULL").collect():
        for dimension in ("os", "gender", "age"):
            users[
                row.time.date(),
                dimension,
                "unknown" if row[dimension] is None else str(row[dimension]),
            ].add(row.user_id)

    def get_weekly_users(day, *segment):
        return set().union(
            *[users.get((day - n * DAY, *segment), ()) for n in range(7)]
        )

    expected = [
        (*key, len(daily_users), len(get_weekly_users(*key)))
        for key, daily_users in users.items()
    ]
    assert_rows(sketch_audience(spark, awkward_source, target), expected)
    assert_rows(
        sketch_audience(
            spark, awkward_source, target, run_time=parse_time("2024-01-30")
        ),
        expected,
    )


def test_large_audience_sketches_are_accurate_size_bounded_and_ignore_duplicates(spark):
    day_offset = col("id") % 2
    feed_df = spark.range(200_000).select(
        (floor(col("id") / 2) + 50_000 * day_offset).alias("user_id"),
        (time_literal(START) + lit(DAY) * day_offset).alias("time"),
        lit("iOS").alias("os"),
    )
    sketches_df = sketches.build_audience_sketches(feed_df, ["os"])
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 66_000
    estimates = sketches.estimate_audience(sketches_df).orderBy("date").collect()
    assert [n for row in estimates for n in row[-2:]] == pytest.approx(
        [100_000] * 3 + [150_000], rel=0.05
    )
    duplicate_input_sketches_df = sketches.build_audience_sketches(
        feed_df.union(feed_df).repartition(7), ["os"]
    )
    assert_rows(sketches.estimate_audience(duplicate_input_sketches_df), estimates)


def test_delay_quantiles_are_within_rank_error(spark, awkward_source):
    rng = random.Random(0)
    lags = [timedelta(seconds=rng.lognormvariate(3, 2) - 5) for _ in range(30_000)]
    feed_df, messages_df = read_events(spark, awkward_source)
    feed_df = feed_df.union(
        make_df(
            spark, FEED.schema, [make_action(1, START - lag, delay=lag) for lag in lags]
        )
    )
    delays = defaultdict(list)
    for source, events_df in (("feed", feed_df), ("messenger", messages_df)):
        for event_time, ingested_at in events_df.select(
            "time", "ingested_at"
        ).collect():
            arrival_hour = ingested_at.replace(minute=0, second=0, microsecond=0)
            delays[source, arrival_hour].append(
                (ingested_at - event_time).total_seconds()
            )

    rows = estimate_delay_quantiles(feed_df, messages_df).collect()
    assert len(rows) == len(delays)
    for row in rows:
        ranked_delays = list(
            enumerate(sorted(delays[row.source, row.arrival_hour]), start=1)
        )
        n = len(ranked_delays)
        assert row.total_rows == n
        for name, p in DELAY_QUANTILES.items():
            assert row[name] in [
                delay
                for rank, delay in ranked_delays
                if abs(rank - p * n) <= 0.002 * n + 1
            ]


def test_heavy_hitters_match_exact_counts(spark, awkward_source):
    feed_rows, message_rows = (
        events_df.collect() for events_df in read_events(spark, awkward_source)
    )
    user_ids_by_role = {
        "feed": [row.user_id for row in feed_rows],
        "sender": [row.user_id for row in message_rows],
        "receiver": [row.receiver_id for row in message_rows],
    }
    expected = []
    for role, user_ids in user_ids_by_role.items():
        counts = Counter(user for user in user_ids if user is not None)
        total = counts.total()
        expected += [
            (role, user, n, total) for user, n in counts.items() if 100 * n >= total
        ]
    assert_rows(usage.heavy_hitter_accounts(spark, awkward_source), expected)


def test_finds_heavy_hitter_at_exactly_one_percent_in_long_tail(spark):
    user_id = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    user_ids_df = spark.range(50_000).select(user_id.alias("user_id"))
    assert_rows(sketches.find_heavy_hitters(user_ids_df), [(-1, 500, 50_000)])


def test_ctr_interval_matches_classic_bootstrap(spark):
    rng = np.random.default_rng(0)
    views = np.append(rng.integers(1, 4, 400), 150)
    likes = rng.binomial(views, rng.random(len(views)))
    rows = [make_action(user, START) for user, n in enumerate(views) for _ in range(n)]
    rows += [
        make_action(user, START, "like")
        for user, n in enumerate(likes)
        for _ in range(n)
    ]
    rows += [
        make_action(None, START),
        make_action(-1, START, "like"),
        make_action(1, START, None),
        make_action(1, "1970-01-01"),
    ]
    feed_df = make_df(spark, FEED.schema, rows)

    single_user_day, multi_user_day = (
        bootstrap_ctr_intervals(feed_df).orderBy("date").collect()
    )
    assert tuple(single_user_day) == (date(1970, 1, 1), 1, 0.0, 0.0, 0.0)
    assert (multi_user_day.users, multi_user_day.ctr) == (
        len(views),
        likes.sum() / views.sum(),
    )
    resample_indices = rng.integers(len(views), size=(5000, len(views)))
    bootstrap_ctrs = likes[resample_indices].sum(axis=1) / views[resample_indices].sum(
        axis=1
    )
    assert 0.005 < np.mean(bootstrap_ctrs < multi_user_day.ctr_low) < 0.06
    assert 0.005 < np.mean(bootstrap_ctrs > multi_user_day.ctr_high) < 0.06
    assert bootstrap_ctr_intervals(feed_df.repartition(5)).orderBy(
        "date"
    ).collect() == [single_user_day, multi_user_day]
