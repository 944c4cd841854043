"""Tests for schema validation, periods, the shared checkpoint directory and connection settings."""

from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, unix_micros

from tallywatch.functions.clock import from_instant, to_instant
from tallywatch.functions.periods import Period
from tallywatch.jobs.mart import load_yesterday
from tallywatch.sources.inputs import read_feed, read_input, register_views
from tallywatch.sources.mart import open_mart
from tallywatch.sources.schemas import FEED, MART, SchemaError
from tallywatch.sources.scratch import materialize, get_checkpoint_dir, workspace
from tests.builders import make_action, parse_time, make_df
from tests.comparison import assert_rows


def test_job_reports_all_schema_mismatches_before_writing(
    spark, awkward_source, tmp_path
):
    invalid_df = (
        read_feed(spark, awkward_source)
        .drop("os")
        .withColumn("age", col("age").cast("string"))
    )
    invalid_df.write.parquet(FEED.path(str(tmp_path)))
    with pytest.raises(
        SchemaError, match=r"os \(string\) is missing; column age is string, not int"
    ):
        load_yesterday(
            spark, str(tmp_path), str(tmp_path / "target"), parse_time("2024-01-30")
        )
    assert not (tmp_path / "target").exists()


def test_extra_columns_are_allowed(spark, awkward_source):
    with_extra_column = read_feed(spark, awkward_source).withColumn("city", lit("x"))
    assert FEED.conform(with_extra_column).columns == FEED.columns


def test_new_table_reads_as_empty_and_missing_table_raises(spark, target):
    open_mart(spark, target)
    assert read_input(spark, target, MART).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_feed(spark, target)


def test_reads_source_from_catalog_namespace(spark):
    rows = [make_action(1, "2024-01-08"), make_action(2, "2024-01-09")]
    session = spark.newSession()
    make_df(session, FEED.schema, rows).createOrReplaceGlobalTempView(FEED.name)
    assert_rows(
        read_feed(
            session,
            "catalog:global_temp",
            Period.days_before(parse_time("2024-01-10"), 1),
        ),
        rows[1:],
    )

    register_views(session, "catalog:global_temp")
    assert_rows(session.table(FEED.name), rows)


def test_periods_are_derived_from_run_time():
    run_time = parse_time("2024-01-10 16:20")
    assert Period.days_before(run_time, 2).days == [date(2024, 1, 8), date(2024, 1, 9)]
    assert Period.closed_buckets(run_time) == Period(
        parse_time("2024-01-09"), parse_time("2024-01-10 16:15")
    )
    assert Period.closed_buckets(parse_time("2024-01-10")) == Period(
        parse_time("2024-01-09"), parse_time("2024-01-10")
    )


def test_rejects_reversed_periods_and_timezone_aware_run_times():
    with pytest.raises(ValueError, match="must end after"):
        Period.of_days(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="naive"):
        Period.days_before(datetime(2024, 1, 10, tzinfo=timezone.utc), 1)


def test_instant_conversion_uses_utc_during_session_timezone_dst_gap(spark):
    time = parse_time("2024-03-10 02:30:00.000001")
    instant = to_instant("time")
    assert_rows(
        make_df(spark, "time timestamp_ntz", [(time,)]).select(
            unix_micros(instant), from_instant(instant)
        ),
        [(1_710_037_800_000_001, time)],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_workspace_cleans_up_only_its_own_files_even_after_failure(spark):
    with pytest.raises(InterruptedError), workspace(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        materialized_df = materialize(temp_df)
        raise InterruptedError
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert materialized_df.count() == 3


def make_unconfigured_session(master):
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_unconfigured_session("local[2]")
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_unconfigured_session("yarn"))
