"""Tests for the physical plan properties that determine how queries scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallywatch.functions.periods import Period
from tallywatch.jobs.ingest import compact_feed
from tallywatch.operators.asof import with_latest_before
from tallywatch.plans import monitoring, usage
from tallywatch.sources.inputs import read_arrivals, read_days, read_events, read_feed
from tallywatch.sources.schemas import FEED, MESSAGES
from tests.builders import parse_time
from tests.comparison import assert_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (monitoring.alert_history_replay, 2, 4),
        (monitoring.segment_alerts, 1, 4),
        (monitoring.seasonal_median_polish, 1, 3),
        (usage.feed_kpi_cube, 1, 3),
        (usage.rolling_active_users, 1, 4),
        (usage.daily_audience_split, 2, 2),
        (usage.approx_correspondents, 1, 2),
    ],
)
def test_events_are_scanned_once_and_stay_distributed(
    spark, sample_source, plan_of, query, scans, shuffles
):
    plan = plan_of(query(spark, sample_source))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == scans
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InPandas", plan
    )
    assert not re.search("ReadSchema: .*(ingested_at|post_id)", plan)


def test_date_filters_prune_event_date_partitions(
    spark, awkward_source, target, plan_of
):
    compact_feed(spark, awkward_source, target)
    day = date(2024, 1, 29)
    for events in (
        read_feed(spark, target, Period.of_days(day, day)),
        read_days(spark, target, FEED, [day]),
    ):
        assert re.search("PartitionFilters: .*event_date.*2024-01-29", plan_of(events))


def test_as_of_lookup_scans_once_and_partitions_by_key_and_slot(
    spark, sample_source, plan_of
):
    events = read_feed(spark, sample_source).select("user_id", "time")
    with_previous = with_latest_before(events, "previous", col("time"), ["user_id"])
    summary = with_previous.agg(F.max("previous"), F.sum("copies"))
    summary.collect()
    plan = plan_of(summary)
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 1
    assert re.search(r"hashpartitioning\(user_id#\d+L, slot#", plan)


def test_read_arrivals_prunes_arrival_date_partitions(
    spark, awkward_source, target, plan_of
):
    for table, events in zip((FEED, MESSAGES), read_events(spark, awkward_source)):
        with_arrival_date = events.withColumn("arrival_date", to_date("ingested_at"))
        with_arrival_date.write.partitionBy("arrival_date").parquet(table.path(target))
    bounds = parse_time("2024-01-29 16:20"), parse_time("2024-01-30 16:20")
    for pruned, unpruned in zip(
        read_arrivals(spark, target, *bounds),
        read_arrivals(spark, awkward_source, *bounds),
    ):
        assert re.search(
            "PartitionFilters: .*arrival_date.*2024-01-29", plan_of(pruned)
        )
        assert_rows(pruned, unpruned.collect())
