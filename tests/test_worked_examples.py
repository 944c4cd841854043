"""Test named queries on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta
from itertools import product
from math import sqrt

import pytest

from tallywatch.plans import events, learning, monitoring, usage
from tests.builders import (
    MINUTE,
    make_action,
    parse_time,
    make_message,
    make_traffic,
    write_source,
)
from tests.comparison import assert_rows

SECOND = timedelta(seconds=1)
OS_FILTER = "dimension = 'os'"


def day(day_num):
    return date(2024, 1, day_num)


def timestamp_on_day(day_num, time="10:00"):
    return parse_time(f"{day(day_num)} {time}")


def concat_tables(*datasets):
    return {
        name: [row for dataset in datasets for row in dataset[name]]
        for name in datasets[0]
    }


# Five constant buckets give bounds of [3, 3]. Both 9 and, after a gap, 20 breach them; they then widen to [-5, 13].
SURGE_TRAFFIC = concat_tables(
    make_traffic("2024-01-10 08:00", [3] * 5 + [9]),
    make_traffic("2024-01-10 12:00", [20, 3]),
)
FIRST = timestamp_on_day(10, "09:15")
SECOND_BREACH = timestamp_on_day(10, "12:00")
CALM = timestamp_on_day(10, "12:15")
BREACHES = [(FIRST, 9.0, 3.0, 3.0), (SECOND_BREACH, 20.0, 3.0, 3.0)]
INCIDENTS = [
    (1, timestamp_on_day(10, "09:20"), None, "traffic_surge", None, None),
    (2, timestamp_on_day(10, "11:00"), SECOND_BREACH, None, None, None),
    (3, CALM, timestamp_on_day(10, "12:20"), None, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_source(tmp_path, **tables))


def test_alert_episode_spans_gap_and_ends_at_next_normal_bucket(run):
    assert_rows(
        run(monitoring.alert_episodes, **SURGE_TRAFFIC),
        [("views", FIRST, SECOND_BREACH, 2, "spike", CALM)],
    )


def test_surge_triggers_alerts_for_every_segment(run):
    segments = [("os", "iOS"), ("gender", "1"), ("age", "20")]
    expected = [
        (*segment, "views", *breach) for segment, breach in product(segments, BREACHES)
    ]
    assert_rows(run(monitoring.segment_alerts, **SURGE_TRAFFIC), expected)


def test_rule_based_alerts_apply_defaults_and_ignore_invalid_rules(run):
    rules = [
        (1, "views", "os", "iOS", None, None, ""),
        (2, "views", "age", "20", 0.0, 1, "ops"),
        (3, "messages", "os", "iOS", None, None, None),
        (4, "views", "os", "ios", None, None, None),
        (5, "views", "os", "iOS", None, 0, None),
        (6, "views", "os", "iOS", -1.0, None, None),
    ]
    zero_tolerance_breaches = [
        (FIRST, 9.0, 3.0, 3.0),
        (SECOND_BREACH, 20.0, 9.0, 9.0),
        (CALM, 3.0, 20.0, 20.0),
    ]
    expected = [(1, ts, "default", *rest) for ts, *rest in BREACHES]
    expected += [(2, ts, "ops", *rest) for ts, *rest in zero_tolerance_breaches]
    assert_rows(
        run(monitoring.rule_based_alerts, **SURGE_TRAFFIC, alert_rules=rules), expected
    )


def test_incident_is_detected_at_bucket_close_but_not_after_incident_ends(run):
    expected = [
        (1, "traffic_surge", 1, "views", 10.0),
        (2, None, 0, None, None),
        (3, None, 0, None, None),
    ]
    assert_rows(
        run(monitoring.incident_detection_times, **SURGE_TRAFFIC, incidents=INCIDENTS),
        expected,
    )


def test_detector_tuning_breaks_ties_by_smallest_iqr_multiplier(run):
    scores = {5: (1, 1, 1, 0.5), 9: (0, 0, 2, 0.0), 13: (0, 0, 2, 0.0)}
    expected = [
        (multiplier, window, *scores[window], (multiplier, window) == (1.5, 5))
        for multiplier, window in product([1.5, 2.0, 3.0, 4.0, 6.0], scores)
    ]
    assert_rows(
        run(learning.detector_tuning, **SURGE_TRAFFIC, incidents=INCIDENTS), expected
    )


def test_root_causes_include_segment_that_drops_to_zero_and_break_ties_by_name(run):
    tables = make_traffic("2024-01-10 08:00", [3] * 5 + [0])
    tables["feed_actions"] += [
        make_action(1, FIRST, age=age) for age in [32, 31, 30, None, None] * 2
    ]
    causes = [("age", 1, "unknown", 4), ("age", 2, "20", -3), ("age", 3, "30", 2)]
    causes += [("os", 1, "iOS", 7), ("gender", 1, "1", 7)]
    assert_rows(
        run(monitoring.alert_root_cause, **tables),
        [("views", FIRST, *cause, 7) for cause in causes],
    )


def test_sender_spike_alerts_require_five_prior_active_days(run):
    messages = [
        make_message(sender, 9, timestamp_on_day(day_num))
        for sender, day_num in product((1, 2, None), (1, 2, 3, 4, 10))
    ]
    messages += [make_message(2, 9, timestamp_on_day(10))] * 50 + [
        make_message(sender, None, timestamp_on_day(20)) for sender in (1, None)
    ] * 4
    assert_rows(
        run(monitoring.sender_spike_alerts, message_actions=messages),
        [(1, day(20), 4, 1.0, 1.0)],
    )


def test_silence_gaps_include_leading_and_trailing_gaps(run):
    buckets = [parse_time("2023-12-25") + n * 15 * MINUTE for n in range(4)]
    range_end = timestamp_on_day(30, "16:15")
    feed = [make_action(None, buckets[0]), make_action(1, buckets[2])]
    messages = [make_message(1, 2, buckets[2] - SECOND)] * 2
    assert_rows(
        run(monitoring.silence_gaps, feed_actions=feed, message_actions=messages),
        [
            ("feed", buckets[1], buckets[2], 1, 2),
            ("feed", buckets[3], range_end, 3518, 0),
            ("messenger", buckets[0], buckets[1], 1, 1),
            ("messenger", buckets[2], range_end, 3519, 1),
        ],
    )


def test_seasonal_comparison_looks_back_exactly_seven_calendar_days(run):
    tables = concat_tables(
        *(
            make_traffic(timestamp_on_day(day_num), [views])
            for day_num, views in [(1, 2), (7, 4), (8, 9), (16, 5)]
        )
    )
    assert_rows(
        run(monitoring.seasonal_bucket_comparison, **tables)
        .filter("metric = 'views'")
        .drop("metric"),
        [
            (timestamp_on_day(1), 2.0, None, None, None, None),
            (timestamp_on_day(7), 4.0, None, None, 2.0, 2.0),
            (timestamp_on_day(8), 9.0, 4.0, 2.0, 3.0, 3.0),
            (timestamp_on_day(16), 5.0, None, None, None, None),
        ],
    )


def test_median_polish_assigns_daily_seasonality_to_baseline_and_spike_to_residual(run):
    feed = [
        make_action(None, timestamp_on_day(29) - timedelta(days=n)) for n in range(36)
    ] + [make_action(1, timestamp_on_day(3))] * 5
    rows = (
        run(monitoring.seasonal_median_polish, feed_actions=feed)
        .filter(OS_FILTER)
        .collect()
    )
    assert len(rows) == 36 * 96
    assert_rows(
        [row for row in rows if row.residual],
        [("os", "iOS", timestamp_on_day(3), 6, 1.0, 5.0)],
    )


def test_job_run_at_period_end_covers_period_and_rows_arriving_at_run_start(run):
    feed = [
        make_action(1, timestamp_on_day(9), delay=15 * MINUTE),
        make_action(1, timestamp_on_day(9), delay=20 * MINUTE + SECOND),
    ]
    start_times = [timestamp_on_day(9, "10:15"), timestamp_on_day(9, "10:20"), None]
    job_runs = [
        (run_id, "alerts", timestamp_on_day(1), 1, start, None)
        for run_id, start in enumerate(start_times)
    ]
    job_runs += [
        (8, "mart", timestamp_on_day(1), 1, timestamp_on_day(10, "16:20"), None),
        (9, "Report", timestamp_on_day(1), 1, timestamp_on_day(10), None),
    ]
    assert_rows(
        run(
            monitoring.schedule_coverage_audit, feed_actions=feed, job_runs=job_runs
        ).filter("event_rows > 0"),
        [
            ("alerts", timestamp_on_day(9), 2, "repeated", 0.0, 2, 1),
            ("mart", timestamp_on_day(9, "00:00"), 1, "once", 58_800.0, 2, 0),
            ("report", timestamp_on_day(9, "00:00"), 0, "missed", None, 2, 2),
        ],
    )


def test_row_arriving_exactly_at_deadline_is_not_late(run):
    deadlines = [15 * MINUTE, 22 * 60 * MINUTE, (30 * 60 + 20) * MINUTE]
    feed = [
        make_action(1, timestamp_on_day(9), delay=deadline + n * SECOND)
        for deadline, n in product(deadlines, (0, 1))
    ]
    assert_rows(
        run(
            events.late_arrival_audit,
            feed_actions=feed,
            message_actions=[make_message(1, 2, timestamp_on_day(9), -MINUTE)],
        ),
        [
            ("feed", day(9), 6, 5, 3, 1, 109_201.0),
            ("messenger", day(9), 1, 0, 0, 0, -60.0),
        ],
    )


def test_attribute_versions_span_inactive_days_and_ties_resolve_to_null(run):
    observations = [
        (1, "iOS"),
        (1, "iOS"),
        (1, "Android"),
        (5, "iOS"),
        (6, "iOS"),
        (6, None),
        (7, "iOS"),
    ]
    assert_rows(
        run(
            events.user_attribute_history,
            feed_actions=[
                make_action(1, timestamp_on_day(day_num), os=os)
                for day_num, os in observations
            ],
        ),
        [
            (1, day(1), day(6), "iOS", 1, 20, 2),
            (1, day(6), day(7), None, 1, 20, 1),
            (1, day(7), None, "iOS", 1, 20, 1),
        ],
    )


def test_weeks_start_on_monday_and_ratios_are_null_without_previous_week(run):
    feed = [make_action(1, timestamp_on_day(7))] * 2 + [
        make_action(user, timestamp_on_day(8)) for user in (1, 1, 2, None)
    ]
    feed += [
        make_action(1, timestamp_on_day(day_num), "like") for day_num in (7, 8, 22)
    ]
    assert_rows(
        run(usage.segment_week_over_week, feed_actions=feed).filter(OS_FILTER),
        [
            (day(1), "os", "iOS", 1, 2, 1, 0.5, None, None, None),
            (day(8), "os", "iOS", 2, 4, 1, 0.25, 2.0, 2.0, 0.5),
            (day(22), "os", "iOS", 1, 0, 1, None, None, None, None),
        ],
    )


def test_rolling_active_users_uses_7_and_28_day_windows(run):
    feed = [
        make_action(user, timestamp_on_day(day_num))
        for user, day_num in [(1, 1), (2, 7), (3, 8), (3, 28), (None, 29)]
    ]
    assert_rows(
        run(usage.rolling_active_users, feed_actions=feed),
        [
            (day(1), 1, 1, 1, 1.0),
            (day(7), 1, 2, 2, 0.5),
            (day(8), 1, 2, 3, 1 / 3),
            (day(28), 1, 1, 3, 1 / 3),
            (day(29), 0, 1, 2, 0.0),
        ],
    )


def test_audience_split_counts_users_per_service_and_excludes_null_ids(run):
    feed = [make_action(user, timestamp_on_day(9)) for user in (1, 2, 3, None)]
    messages = [
        make_message(*pair, timestamp_on_day(9))
        for pair in [(1, 4), (2, 2), (None, 4), (5, None)]
    ] + [make_message(1, None, timestamp_on_day(10))]
    assert_rows(
        run(usage.daily_audience_split, feed_actions=feed, message_actions=messages),
        [
            (day(9), 3, 3, 2, 1, 2, 2, 2 / 3, 1 / 3, 1.5),
            (day(10), 0, 1, 0, 0, 1, 0, None, None, None),
        ],
    )


def test_retention_cohorts_ignore_epoch_zero_timestamps(run):
    feed = [
        make_action(1, "1970-01-01"),
        *[
            make_action(user, timestamp_on_day(day_num))
            for user, day_num in [(1, 1), (2, 1), (1, 3), (1, 3), (3, 3)]
        ],
    ]
    expected = [(day(1), 0, 2, 2, 1.0), (day(1), 2, 2, 1, 0.5), (day(3), 0, 1, 1, 1.0)]
    assert_rows(run(usage.retention_cohorts, feed_actions=feed), expected)


def test_growth_accounting_counts_user_as_returning_after_inactive_week(run):
    feed = [
        make_action(user, timestamp_on_day(day_num))
        for user, day_num in [(1, 7), (1, 8), (1, 22), (2, 1), (3, 22)]
    ]
    expected = [(day(1), 2, 0, 0, 0), (day(8), 0, 1, 0, 1), (day(22), 1, 0, 1, 0)]
    assert_rows(run(usage.weekly_growth_accounting, feed_actions=feed), expected)


def test_session_continues_across_midnight_with_gap_of_exactly_30_minutes(run):
    feed = [
        make_action(1, timestamp_on_day(9, "23:45")),
        make_action(1, timestamp_on_day(10, "00:15"), "like"),
        make_action(1, timestamp_on_day(10, "00:45:01")),
    ]
    feed += [make_action(user, timestamp_on_day(9)) for user in (2, 2, None)]
    expected = [(day(9), 2, 2, 4, 1, 900.0, 900.0), (day(10), 1, 1, 1, 0, 0.0, 0.0)]
    assert_rows(run(usage.daily_session_kpis, feed_actions=feed), expected)


def test_likes_are_attributed_to_views_within_inclusive_one_hour_window(run):
    views = [
        (1, timestamp_on_day(9, "23:30")),
        (2, timestamp_on_day(10)),
        (2, timestamp_on_day(10, "10:10")),
        (None, timestamp_on_day(10)),
    ]
    likes = [(1, "00:30"), (1, "00:30:01"), (2, "10:10"), (2, "10:11"), (None, "10:01")]
    feed = [make_action(*view) for view in views] + [
        make_action(user, timestamp_on_day(10, time), "like") for user, time in likes
    ]
    feed.append(make_action(2, timestamp_on_day(10, "10:11"), "like", post=2))
    assert_rows(
        run(usage.like_attribution, feed_actions=feed),
        [(day(10), 6, 3, 3, 1220.0, 60.0)],
    )


def test_replies_span_midnight_and_timestamp_ties_are_ordered_by_sender(run):
    next_day_messages = [
        (2, 1, "01:00"),
        (2, 1, "01:10"),
        (1, 2, "01:10"),
        (2, 1, "01:20"),
        (3, 3, "01:20"),
    ]
    messages = [make_message(1, 2, timestamp_on_day(9, "23:00"))] * 2 + [
        make_message(sender, receiver, timestamp_on_day(10, time))
        for sender, receiver, time in next_day_messages
    ]
    expected = [(day(9), 1, 1, 0, None, None), (day(10), 4, 1, 3, 600.0, 5880.0)]
    assert_rows(run(usage.message_reply_times, message_actions=messages), expected)


def test_top_ten_posts_are_ranked_by_views_then_likes_then_id(run):
    feed = [
        make_action(1, timestamp_on_day(9), post=post) for post in [*range(1, 12), None]
    ] + [make_action(None, timestamp_on_day(9), post=5)]
    feed += [
        make_action(1, timestamp_on_day(9), "like", post=post) for post in (11, 12, 12)
    ]
    ranking = [
        (5, 2, 0, 1, 0.0),
        (11, 1, 1, 1, 1.0),
        *[(post, 1, 0, 1, 0.0) for post in (1, 2, 3, 4, 6, 7, 8, 9)],
    ]
    expected = [(day(9), rank, *row) for rank, row in enumerate(ranking, start=1)]
    assert_rows(run(usage.top_posts_daily, feed_actions=feed), expected)


def test_user_exactly_at_upper_bound_is_not_an_outlier(run):
    counts_by_day = {1: [1, 2, 2, 3, 7], 2: [1, 2, 2, 3, 8]}
    feed = [
        make_action(user, timestamp_on_day(day_num))
        for day_num, counts in counts_by_day.items()
        for user, count in enumerate(counts)
        for _ in range(count)
    ]
    feed += [make_action(None, timestamp_on_day(2))] * 20
    assert_rows(
        run(usage.heavy_user_outliers, feed_actions=feed), [(day(2), 4, 8, 7.0, 0.5)]
    )


def test_segment_ctr_is_compared_with_other_segments_when_present(run):
    users = [(1, "iOS", 0), (2, "iOS", 1), (3, "Android", 1), (4, "Android", 2)]
    feed = [
        make_action(user, timestamp_on_day(9), action, os)
        for user, os, likes in users
        for action in ["view"] + ["like"] * likes
    ]
    assert_rows(
        run(
            usage.ctr_segment_test,
            feed_actions=[*feed, make_action(5, timestamp_on_day(9), "like")],
        ).filter("dimension != 'age'"),
        [
            ("os", "iOS", 2, 0.5, 2, 1.5, -sqrt(2)),
            ("os", "Android", 2, 1.5, 2, 0.5, sqrt(2)),
            ("gender", "1", 4, 1.0, 0, None, None),
        ],
    )
