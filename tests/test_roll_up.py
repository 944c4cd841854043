"""Tests that distinct user counts per segment scale by increasing task count rather than task size."""

import re
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallywatch.functions.clock import BUCKET, time_literal
from tallywatch.operators.alerts import detect_rule_breaches, detect_segment_breaches
from tallywatch.operators.buckets import build_segment_series
from tallywatch.operators.segments import build_kpi_cube
from tallywatch.sources.schemas import ALERT_RULES
from tallywatch.sources.scratch import (
    INITIAL_PARTITIONS_SETTING,
    ADVISORY_PARTITION_SIZE_SETTING,
    with_min_shuffle_partitions,
)
from tests.builders import parse_time, make_df
from tests.comparison import assert_rows

START = parse_time("2024-01-09 10:00")
SURGE_BUCKET = START + 7 * BUCKET


def create_feed_with_surge(spark, num_views):
    """Build eight equal-sized buckets with 10 users each, except 1,000 in the last. Each user is on iOS and Android."""
    bucket = col("id") % 8
    index_in_bucket = expr("id div 8")
    return spark.range(num_views, numPartitions=4).select(
        (index_in_bucket % when(bucket == 7, 1000).otherwise(10)).alias("user_id"),
        (time_literal(START) + lit(BUCKET) * bucket).alias("time"),
        lit("view").alias("action"),
        when(col("id") < num_views // 2, "iOS").otherwise("Android").alias("os"),
        lit(1).alias("gender"),
        lit(20).alias("age"),
    )


@pytest.fixture
def most_tasks(spark):
    """Yield a function that returns the maximum task count across the stages the test has run."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_max_task_count():
        stages = [
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        ]
        return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def unmerged(spark):
    """Return a session in which even test-sized shuffle partitions are too large for AQE to coalesce."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


@pytest.fixture
def stage_tasks(spark):
    """Yield a function that returns the task count of each stage the test has run, in stage order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_task_counts():
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return [
            info.numTasks
            for info in map(tracker.getStageInfo, sorted(stages))
            if info and info.numCompletedTasks
        ]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(("views", "tasks"), [(16_000, 4), (8_000_000, 6)])
def test_segment_alert_task_count_scales_with_feed_size(
    spark, most_tasks, views, tasks
):
    alerts = detect_segment_breaches(create_feed_with_surge(spark, views)).filter(
        "metric = 'users_feed'"
    )
    assert_rows(
        alerts.select("dimension_value", "ts", "value", "up"),
        [
            (value, SURGE_BUCKET, 1000.0, 10.0)
            for value in ("iOS", "Android", "1", "20")
        ],
    )
    assert most_tasks() == tasks


@pytest.mark.parametrize(("views", "tasks"), [(3_000_000, 6), (6_000_000, 12)])
def test_cube_task_count_accounts_for_eight_grouping_sets(
    spark, most_tasks, views, tasks
):
    cube = build_kpi_cube(create_feed_with_surge(spark, views)).select(
        "os", "dau", "views"
    )
    assert_rows(
        cube,
        [(None, 1000, views), ("iOS", 1000, views // 2), ("Android", 1000, views // 2)]
        * 4,
    )
    assert most_tasks() == tasks


def test_rule_alert_task_count_scales_with_feed_size(spark, most_tasks):
    rules = make_df(
        spark, ALERT_RULES.schema, [(1, "users_feed", "age", "20", None, None, None)]
    )
    alerts = detect_rule_breaches(create_feed_with_surge(spark, 8_000_000), rules)
    assert_rows(
        alerts.select("rule_id", "ts", "value", "up"), [(1, SURGE_BUCKET, 1000.0, 10.0)]
    )
    assert most_tasks() == 6


def test_cube_per_user_aggregation_scales_beyond_session_shuffle_partitions(
    unmerged, stage_tasks
):
    cube = build_kpi_cube(create_feed_with_surge(unmerged, 3_000_000)).select(
        "os", "dau", "views"
    )
    assert_rows(
        cube,
        [
            (None, 1000, 3_000_000),
            ("iOS", 1000, 1_500_000),
            ("Android", 1000, 1_500_000),
        ]
        * 4,
    )
    _, _, scan_tasks, user_agg_tasks, expand_tasks, *_ = stage_tasks()
    assert (scan_tasks, user_agg_tasks, expand_tasks) == (4, 6, 6)


@pytest.mark.parametrize("own", [None, "5"])
def test_min_shuffle_partitions_restores_config_even_after_failure(unmerged, own):
    if own:
        unmerged.conf.set(INITIAL_PARTITIONS_SETTING, own)
    counts = unmerged.range(2).groupBy("id").count()
    assert with_min_shuffle_partitions(counts, int(own or 4)) is counts
    assert_rows(with_min_shuffle_partitions(counts, 9), [(0, 1), (1, 1)])
    with pytest.raises(PySparkException):
        with_min_shuffle_partitions(
            counts.filter(assert_true(col("count") > 1).isNull()), 9
        )
    assert unmerged.conf.get(INITIAL_PARTITIONS_SETTING, None) == own


def test_segment_series_counts_distinct_users_without_hash_aggregate_on_user_and_segment(
    spark, capsys
):
    logged_in_rows = [
        (1, "view", "iOS"),
        (1, "like", "Android"),
        (2, "view", None),
        (2, "view", "unknown"),
    ]
    feed = spark.createDataFrame(
        [*logged_in_rows, (None, "view", "Web")],
        "user_id long, action string, os string",
    )
    series = build_segment_series(
        feed.withColumns({"time": time_literal(START), "age": lit(20)}), ["os", "age"]
    )
    assert_rows(
        series.groupBy("dimension_value")
        .pivot("metric", ["users_feed", "views", "likes"])
        .sum("value"),
        [
            ("iOS", 1.0, 1.0, 0.0),
            ("Android", 1.0, 0.0, 1.0),
            ("unknown", 1.0, 2.0, 0.0),
            ("Web", 0.0, 0.0, 0.0),
            ("20", 2.0, 3.0, 1.0),
        ],
    )
    series.explain()
    hash_agg_keys = re.findall(r"HashAggregate\(keys=\[(.*?)]", capsys.readouterr().out)
    assert hash_agg_keys and not [
        keys
        for keys in hash_agg_keys
        if "user_id" in keys and "dimension_value" in keys
    ]


@pytest.mark.parametrize(("own", "tasks"), [(None, 2), ("64m", 1)])
def test_min_shuffle_partitions_uses_small_advisory_size_unless_configured(
    spark, own, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    if own:
        session.conf.set(ADVISORY_PARTITION_SIZE_SETTING, own)
    hashes = session.range(300_000).select(*[xxhash64("id", lit(n)) for n in range(9)])
    assert (
        with_min_shuffle_partitions(hashes.distinct().select(spark_partition_id()), 40)
        .distinct()
        .count()
        == tasks
    )
    assert session.conf.get(ADVISORY_PARTITION_SIZE_SETTING, None) == own
