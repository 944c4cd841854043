"""Tests for drift detection and incident impact against a daily seasonal baseline, using synthetic series."""

import random
from datetime import timedelta

import numpy as np

from tallywatch.functions.clock import BUCKET, BUCKETS_PER_DAY
from tallywatch.operators.incidents import estimate_incident_impact
from tallywatch.operators.seasonality import detect_drifts
from tallywatch.sources.schemas import INCIDENTS
from tests.builders import parse_time, make_df
from tests.comparison import assert_rows

START = parse_time("2024-01-01")


def make_series_df(spark, values):
    rows = [("views", START + i * BUCKET, value) for i, value in enumerate(values)]
    return make_df(spark, "metric string, ts timestamp_ntz, value double", rows)


def test_detects_sustained_drop_and_ignores_short_dip(spark):
    values = [100] * 4 * BUCKETS_PER_DAY + [0] * 3 + [100] * 21 + [55] * 40 + [100] * 32
    drift_times = (
        parse_time("2024-01-05 06:00"),
        parse_time("2024-01-05 12:00"),
        parse_time("2024-01-05 15:45"),
    )
    assert_rows(
        detect_drifts(make_series_df(spark, values)),
        [("views", "fall", *drift_times, 800.0)],
    )


def test_drift_peaks_match_reference_cusum(spark):
    values = random.Random(0).choices(range(1, 60), k=10 * BUCKETS_PER_DAY)
    peaks, cusum = [], 0
    for i in range(2 * BUCKETS_PER_DAY - 1, len(values)):
        baseline = float(np.median(values[i::-BUCKETS_PER_DAY][1:8]))
        if cusum == 0:
            peaks.append(0)
        cusum = max(0, cusum + values[i] - 1.25 * baseline)
        peaks[-1] = max(peaks[-1], cusum)
    all_drifts_df = detect_drifts(
        make_series_df(spark, values), share_of_day=0, least_duration=timedelta(0)
    )
    upward_drifts_df = all_drifts_df.filter("direction = 'rise'")
    assert_rows(upward_drifts_df.select("excess"), [(peak,) for peak in peaks if peak])


def test_drift_requires_minimum_duration_regardless_of_magnitude(spark):
    baseline = [100] * 4 * BUCKETS_PER_DAY
    assert detect_drifts(
        make_series_df(spark, baseline + [900] * 9 + baseline)
    ).isEmpty()
    assert (
        detect_drifts(make_series_df(spark, baseline + [900] * 10 + baseline)).count()
        == 1
    )


def test_impact_baseline_excludes_incident_days(spark):
    views_by_day = {1: 100, 2: 120, 3: 11, 4: 990, 20: 5}
    rows = [
        (parse_time(f"2024-01-{day:02} 10:00"), views, 0, 8)
        for day, views in views_by_day.items()
    ]
    counts_df = make_df(
        spark, "ts timestamp_ntz, views bigint, likes bigint, messages bigint", rows
    )
    incident_rows = [
        (day, parse_time(f"2024-01-{day:02} 10:05"), None, None, None, None)
        for day in (3, 4, 20)
    ]
    assert_rows(
        estimate_incident_impact(
            counts_df, make_df(spark, INCIDENTS.schema, incident_rows)
        ).filter("incident_id != 4"),
        [
            (3, "views", 1, 11, 110.0, -0.9),
            (3, "likes", 1, 0, 0.0, None),
            (3, "messages", 1, 8, 8.0, 0.0),
        ],
    )
