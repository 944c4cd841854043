"""Tests for the IQR anomaly detector on synthetic series and for the alerting built on it."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from tallywatch.operators.buckets import compute_bucket_counts
from tallywatch.operators.detector import IqrDetector
from tallywatch.plans.monitoring import alert_revision_audit
from tallywatch.sources.inputs import read_events
from tests.builders import (
    MINUTE,
    make_action,
    parse_time,
    make_df,
    make_traffic,
    write_source,
)
from tests.comparison import assert_rows

SPIKE_VALUES = [10, 12, 11, 13, 12, 11, 14, 40, 38, 12]


def make_series_df(spark, **series):
    rows = [
        (metric, ts, value)
        for metric, values in series.items()
        for ts, value in enumerate(values)
    ]
    return make_df(spark, "metric string, ts int, value double", rows)


def test_alerts_use_only_preceding_rows(spark):
    assert_rows(
        IqrDetector()
        .judge(make_series_df(spark, m=SPIKE_VALUES))
        .filter("is_alert")
        .select("ts", "low", "up", "deviation"),
        [(7, 17 / 3, 53 / 3, 26 / 14), (8, 14 / 3, 59 / 3, 0.05)],
    )


def test_chart_bands_use_centred_window(spark):
    lower_bounds = [
        row.low
        for row in IqrDetector()
        .bands(make_series_df(spark, m=SPIKE_VALUES))
        .orderBy("ts")
        .collect()
    ]
    assert lower_bounds == pytest.approx(
        [None, None, None, 7, 7, 17 / 3, 5.25, -14.2, -19.5, -85 / 3]
    )


def test_handles_flat_short_null_and_non_finite_series(spark):
    series_df = make_series_df(
        spark,
        step=[10] * 5 + [20] * 3,
        on_the_fence=[1, 2, 3, 4, 5, 12],
        short=[1, 1, 1, 1, 99],
        ends_in_nan=[1] * 5 + [math.nan],
        ends_in_null=[1] * 5 + [None],
        ends_in_infinity=[1] * 5 + [math.inf],
        after_infinity=[1, 1, math.inf, 1, 1, 99],
        after_nan=[1, 1, math.nan, 1, 1, 99],
        after_zero=[0] * 5 + [1],
    )
    assert_rows(
        IqrDetector()
        .judge(series_df)
        .filter("is_alert")
        .select("metric", "ts", "deviation"),
        [
            ("step", 5, 1.0),
            ("step", 6, 0.0),
            ("ends_in_infinity", 5, None),
            ("after_zero", 5, None),
        ],
    )


@pytest.mark.parametrize("history", [1, 4, 7])
def test_bands_match_numpy_reference(spark, history):
    values = random.Random(history).choices(range(50), k=25)
    quartiles = {
        ts: np.quantile(values[ts - history : ts], [0.25, 0.75])
        for ts in range(history, 25)
    }
    upper_fences = {ts: q3 + 1.5 * (q3 - q1) for ts, (q1, q3) in quartiles.items()}
    expected = []
    for ts in range(25):
        window_start = ts - history // 2
        window_fences = [
            upper_fences[i]
            for i in range(window_start, window_start + history)
            if i in upper_fences
        ]
        expected.append((ts, float(np.mean(window_fences)) if window_fences else None))
    assert_rows(
        IqrDetector(1.5, history)
        .bands(make_series_df(spark, m=values))
        .select("ts", "up"),
        expected,
    )


def test_replay_matches_live_detection_on_lookback_window(spark):
    detector = IqrDetector()
    result_cols = ["low", "up", "is_alert"]
    windows = {
        str(end): SPIKE_VALUES[max(end - detector.reach, 0) : end + 1]
        for end in range(len(SPIKE_VALUES))
    }
    live_df = detector.judge_latest(make_series_df(spark, **windows)).selectExpr(
        "int(metric)", *result_cols
    )
    assert_rows(
        detector.judge(make_series_df(spark, m=SPIKE_VALUES)).select(
            "ts", *result_cols
        ),
        live_df.collect(),
    )


@pytest.mark.parametrize("settings", [(4, 0), (-1, 5), (math.nan, 5), (math.inf, 5)])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        IqrDetector(*settings)


def test_bucket_width_is_configurable(spark, tmp_path):
    event_dfs = read_events(
        spark, write_source(tmp_path, **make_traffic("2024-01-10 09:30", [1, 2, 3]))
    )
    hourly_df = compute_bucket_counts(*event_dfs, width=timedelta(hours=1))
    assert_rows(
        hourly_df,
        [
            (parse_time("2024-01-10 09:00"), 1, 3, 0, 2),
            (parse_time("2024-01-10 10:00"), 1, 3, 0, 1),
        ],
    )


def test_audit_reports_false_and_missed_alerts_caused_by_late_data(spark, tmp_path):
    last_bucket = parse_time("2024-01-10 09:15")
    run_time = parse_time("2024-01-10 09:30")
    tables = make_traffic("2024-01-10 08:00", [3] * 5 + [1])
    tables["feed_actions"] += [make_action(2, last_bucket, delay=20 * MINUTE)] * 2
    tables["message_actions"] += tables["message_actions"][-1:]
    runs = [
        (9, "alerts", run_time, 1, run_time, None),
        (1, "alerts", run_time, 2, run_time + 5 * MINUTE, None),
    ]
    assert_rows(
        alert_revision_audit(spark, write_source(tmp_path, job_runs=runs, **tables)),
        [
            ("views", last_bucket, 9, 1.0, 3.0, "false_alarm"),
            ("users_feed", last_bucket, 9, 1.0, 2.0, "missed"),
            ("messages", last_bucket, 9, 2.0, 2.0, "confirmed"),
        ],
    )
