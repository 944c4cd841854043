"""Tests for feed KPIs by segment, using cases small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywatch.operators.segments import decompose_ctr_change, build_kpi_cube
from tallywatch.sources.inputs import read_feed
from tallywatch.sources.schemas import FEED
from tests.builders import make_action, make_df
from tests.comparison import assert_rows

DAY = date(2024, 1, 9)


def make_actions(day, os, num_views, num_likes):
    return [make_action(1, day, os=os)] * num_views + [
        make_action(1, day, "like", os=os)
    ] * num_likes


def test_multi_device_user_is_counted_once_per_cube_cell(spark):
    user_os_pairs = [
        (1, "iOS"),
        (1, "Android"),
        (2, "iOS"),
        (3, "iOS"),
        (None, "iOS"),
        (None, None),
    ]
    feed = make_df(
        spark,
        FEED.schema,
        [make_action(user_id, "2024-01-09", os=os) for user_id, os in user_os_pairs],
    )
    assert_rows(
        build_kpi_cube(feed, ["os"]).select("by_os", "os", "dau", "views"),
        [
            (False, None, 3, 6),
            (True, "iOS", 3, 4),
            (True, "Android", 1, 1),
            (True, None, 0, 1),
        ],
    )


@pytest.mark.parametrize(
    ("android_now", "expected"),
    [
        pytest.param(
            (10, 3),
            [("Android", 0.1, 0.0, 0.1), ("iOS", 0.0, 0.0, 0.1)],
            id="likes more",
        ),
        pytest.param(
            (30, 3),
            [("Android", 0.0, -0.05, -0.1), ("iOS", 0.0, -0.05, -0.1)],
            id="views more",
        ),
    ],
)
def test_ctr_decomposition_separates_rate_and_mix_effects(spark, android_now, expected):
    previous_rows = make_actions("2024-01-08", "iOS", 10, 5) + make_actions(
        "2024-01-08", "Android", 10, 1
    )
    current_rows = make_actions("2024-01-09", "iOS", 10, 5) + make_actions(
        "2024-01-09", "Android", *android_now
    )
    effects = decompose_ctr_change(
        make_df(spark, FEED.schema, previous_rows + current_rows), ["os"]
    )
    assert_rows(effects, [(DAY, "os", *row) for row in expected])


def test_effects_sum_to_ctr_change_for_each_dimension(spark, awkward_source):
    grouped = decompose_ctr_change(read_feed(spark, awkward_source)).groupBy(
        "date", "dimension", "ctr_change"
    )
    rows = grouped.agg(
        F.sum(col("rate_effect") + col("mix_effect")).alias("explained")
    ).collect()
    assert rows and [row.explained for row in rows] == pytest.approx(
        [row.ctr_change for row in rows]
    )
