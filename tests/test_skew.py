"""Tests that skew-handling operators return the same rows as their standard equivalents."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallywatch.functions.frames import subtract_distinct
from tallywatch.operators import asof, skew
from tallywatch.operators.quantiles import compute_exact_quantiles
from tallywatch.plans import usage, usage_sql
from tests.builders import GREATEST_ID, LEAST_ID, parse_time, make_df
from tests.comparison import assert_matches_sql, assert_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [LEAST_ID] * 200 + [GREATEST_ID] * 50 + [1, 2, None]
    skewed_df = make_df(spark, "key bigint, n int", zip(keys, range(len(keys))))
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(LEAST_ID, "hot"), (1, "cold"), (3, "unused")],
    )
    result = skew.salted_join(skewed_df, lookup_df, "key", [LEAST_ID, GREATEST_ID], how)
    assert_rows(result, skewed_df.join(lookup_df, "key", how).collect())


def test_hot_key_is_detected_and_salted_evenly(spark):
    df = spark.range(300_000).withColumn(
        "key", when(col("id") < 100_000, 0).otherwise(col("id"))
    )
    hot_keys = skew.find_hot_keys(df.groupBy("key").count(), "key", "count")
    assert hot_keys == [0]
    assert 0 in skew.find_frequent_values(df, "key", 0.01)
    max_group_size = (
        skew.salted(df, "key", hot_keys)
        .groupBy("key", skew.SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 2 * 100_000 / skew.SALTS


@pytest.mark.parametrize(("size", "is_hinted"), [(5, True), (6, False)])
def test_broadcast_hint_is_applied_only_within_row_threshold(
    spark, monkeypatch, capsys, size, is_hinted
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    skew.broadcast_if_small(spark.range(size)).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == is_hinted


@pytest.mark.parametrize("slot_minutes", [1, 60])
def test_as_of_lookup_matches_brute_force_search(spark, monkeypatch, slot_minutes):
    monkeypatch.setattr(asof, "SLOT", timedelta(minutes=slot_minutes))
    rng = random.Random(0)
    timestamps = [
        parse_time("2024-01-01") + timedelta(seconds=3 * rng.randrange(60) ** 2)
        for _ in range(400)
    ]
    rows = [
        (rng.choice([1, 1, 1, 1, 1, 2, 3, None]), time, rng.random() < 0.2)
        for time in timestamps
    ]
    marked_at = when(col("is_mark"), col("time"))
    events = make_df(spark, "key int, time timestamp_ntz, is_mark boolean", rows)
    result = asof.with_latest_before(
        events, "mark", marked_at, ["key"], ["is_mark"]
    ).filter("NOT is_mark")
    assert_rows(
        [
            (row.key, row.time, row.mark)
            for row in result.collect()
            for _ in range(row.copies)
        ],
        [
            (
                key,
                time,
                max(
                    (t for k, t, mark in rows if mark and k == key and t < time),
                    default=None,
                ),
            )
            for key, time, is_mark in rows
            if not is_mark
        ],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(usage.like_attribution, usage_sql.LIKE_ATTRIBUTION, id="likes"),
        pytest.param(
            usage.message_reply_times, usage_sql.MESSAGE_REPLY_TIMES, id="replies"
        ),
    ],
)
def test_results_are_independent_of_slot_duration(
    spark, awkward_source, monkeypatch, query, sql
):
    monkeypatch.setattr(asof, "SLOT", timedelta(minutes=1))
    assert_matches_sql(query(spark, awkward_source), sql, awkward_source)


def test_subtract_distinct_returns_null_safe_set_difference(spark):
    incoming_df = make_df(
        spark,
        "a int, b string",
        [(1, None)] * 50 + [(None, None), (1, "x"), (1, "X"), (1, "X")],
    )
    existing_df = make_df(spark, "a int, b string", [(1, None), (1, "x"), (2, "y")])
    assert_rows(subtract_distinct(incoming_df, existing_df), [(None, None), (1, "X")])


def test_quantiles_match_numpy(spark):
    rng = random.Random(0)
    samples = {
        "one": [3.5],
        "two": [0.0, 1e9],
        "tied": [0.0] * 90 + [5.0] * 10,
        "crowded": [1000 + rng.random() for _ in range(301)],
        "wide": [float(int(rng.lognormvariate(3, 3))) for _ in range(1000)],
    }
    rows = [
        (key, value, n)
        for key, values in samples.items()
        for value, n in Counter(values).items()
    ]
    rows += [("one", None, 7), ("none", None, 1)]
    histogram = make_df(spark, "key string, value double, n bigint", rows)
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    assert_rows(
        compute_exact_quantiles(histogram, "key", "value", "n", quantiles),
        [
            (key, *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in samples.items()
        ],
    )
