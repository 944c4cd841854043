"""Tests for the activation funnel, using a small set of synthetic users."""

from datetime import date

from tallywatch.operators.funnels import compute_activation_funnel
from tallywatch.sources.schemas import FEED, MESSAGES
from tests.builders import make_action, make_df, make_message
from tests.comparison import assert_rows

DAY = date(2024, 1, 9)
(
    FINISHES,
    LIKES_TOO_EARLY,
    LIKES_TOO_LATE,
    WRITES_TO_SELF,
    GOES_BACKWARDS,
    JUST_IN_TIME,
) = range(6)


def test_counts_only_steps_completed_in_order_within_one_week(spark):
    feed_rows = [
        *[make_action(user, "2024-01-09 10:05") for user in (*range(6), None)] * 2,
        make_action(FINISHES, "1970-01-01"),
        make_action(FINISHES, "2024-01-09 12:05", "like"),
        make_action(LIKES_TOO_EARLY, "2024-01-09 10:04:59", "like"),
        make_action(LIKES_TOO_LATE, "2024-01-16 10:05", "like"),
        make_action(JUST_IN_TIME, "2024-01-16 10:02", "like"),
        make_action(GOES_BACKWARDS, "2024-01-09 10:03", "like"),
        make_action(WRITES_TO_SELF, "2024-01-09 10:05", "like"),
    ]
    message_rows = [
        make_message(LIKES_TOO_EARLY, FINISHES, "2024-01-09 12:30"),
        make_message(FINISHES, 9, "2024-01-09 13:05"),
        make_message(9, FINISHES, "2024-01-10 10:05"),
        make_message(GOES_BACKWARDS, 9, "2024-01-09 10:02"),
        make_message(9, GOES_BACKWARDS, "2024-01-09 10:01"),
        make_message(WRITES_TO_SELF, WRITES_TO_SELF, "2024-01-09 13:00"),
    ]
    assert_rows(
        compute_activation_funnel(
            make_df(spark, FEED.schema, feed_rows),
            make_df(spark, MESSAGES.schema, message_rows),
        ),
        [
            (DAY, 1, "view", 6, None, 0.0),
            (DAY, 2, "like", 3, 0.5, (2 + 0 + 167.95) / 3),
            (DAY, 3, "send", 1, 1 / 3, 3.0),
            (DAY, 4, "receive", 1, 1.0, 24.0),
        ],
    )
