"""Point-in-time replay of past alert and report runs, based on each event's ingestion time.

To avoid joining events to every run that could read them, each event is aggregated into an increment
of its time bucket at the first run start after ingestion. Runs read running totals of the increments.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tallywatch.functions.clock import BUCKET, DAY, bucket_start, time_literal
from tallywatch.functions.frames import first_by, repartition_by_keys, union_by_name
from tallywatch.functions.measures import (
    action_counts,
    finite_or_null,
    has_user,
    ratio,
    totals,
)
from tallywatch.operators.buckets import (
    COUNT_METRICS,
    unpivot_metrics,
    filter_complete_buckets,
    mask_logged_out_actions,
)
from tallywatch.operators.detector import IqrDetector
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.sources.outbox import destination_or_default
from tallywatch.sources.scratch import materialize

RUN_COLUMNS = ("run_id", "started_at", "destination")
RUN_ORDER = ("started_at", "run_id")


def get_started_runs(job_runs: DataFrame, job_name: str) -> DataFrame:
    """Return the runs of ``job_name`` that started, with their delivery destinations."""
    started_runs = job_runs.filter(
        (col("job_name") == job_name) & col("started_at").isNotNull()
    )
    return started_runs.select(
        "run_id", "started_at", destination_or_default(col("chat")).alias("destination")
    )


def replay_alert_runs(
    feed: DataFrame,
    messages: DataFrame,
    runs: DataFrame,
    detector: IqrDetector = IqrDetector(),
) -> DataFrame:
    """Replay alert runs and deduplicate alerts per destination, keeping the earliest run that raised each."""
    results, _ = _evaluate_runs(feed, messages, runs, detector)
    alerts = results.filter("is_alert").select(
        *RUN_COLUMNS, "metric", "ts", "value", "deviation"
    )
    return first_by(alerts, ["destination", "metric", "ts"], RUN_ORDER)


def simulate_on_time_alerts(
    series: DataFrame,
    first_run: datetime,
    last_run: datetime,
    detector: IqrDetector = IqrDetector(),
) -> DataFrame:
    """Simulate a run every 15 minutes and return each alert with the ``run_at`` and chart of its first run.

    A run reads buckets from the start of the previous day, so all runs on a day read prefixes of the
    same series. After a gap, the next day's runs re-evaluate the same bucket with a shorter history.
    """
    bucket_date = to_date("ts")
    run_day = col("run_day")
    run_at = col("run_at")
    run_day_series = series.withColumn(
        "run_day", explode(array(bucket_date, date_add(bucket_date, 1)))
    )
    next_ts = lead("ts").over(Window.partitionBy("run_day", "metric").orderBy("ts"))
    earliest_run_at = greatest(
        col("ts") + lit(BUCKET), run_day.cast("timestamp_ntz"), time_literal(first_run)
    )
    is_evaluated = (to_date(run_at) == run_day) & (
        run_at <= least(next_ts, time_literal(last_run))
    )
    alerts = (
        detector.judge(run_day_series, ["run_day", "metric"])
        .withColumn("run_at", earliest_run_at)
        .withColumn("is_judged", is_evaluated)
        .filter("is_alert AND is_judged")
        .select("metric", col("ts").alias("alert_ts"), run_at, run_day)
    )
    first_alerts = first_by(alerts, ["metric", "alert_ts"], ["run_at"])
    chart_series = first_alerts.join(run_day_series, ["run_day", "metric"]).filter(
        "ts <= alert_ts"
    )
    return detector.charted(chart_series, ["metric", "run_at"])


def audit_alert_revisions(
    feed: DataFrame,
    messages: DataFrame,
    runs: DataFrame,
    detector: IqrDetector = IqrDetector(),
) -> DataFrame:
    """Compare the first run's result for each bucket with the result on all events, where either is an alert.

    The ``outcome`` is ``confirmed`` if both alert; ``false_alarm`` or ``missed`` if late-arriving events
    changed the result; or ``unjudged`` if the bucket was never the latest one for any run.
    """
    results, increments = _evaluate_runs(feed, messages, runs, detector)
    join_keys = ["metric", "ts"]
    live_results = first_by(
        results.select(*join_keys, *RUN_ORDER, "value", "is_alert"),
        join_keys,
        RUN_ORDER,
    )
    counts = filter_complete_buckets(
        increments.groupBy("ts").agg(*totals(["feed_rows", *COUNT_METRICS]))
    )
    final_results = detector.judge(unpivot_metrics(counts)).select(
        *join_keys, "value", "is_alert"
    )
    was_alert = col("live.is_alert")
    is_alert = col("final.is_alert")
    outcome = (
        when(was_alert.isNull(), "unjudged")
        .when(~was_alert, "missed")
        .when(~is_alert, "false_alarm")
        .otherwise("confirmed")
    )
    return (
        final_results.alias("final")
        .join(live_results.alias("live"), join_keys, "left")
        .filter(was_alert | is_alert)
        .select(
            *join_keys,
            "run_id",
            finite_or_null("live.value").alias("live_value"),
            finite_or_null("final.value").alias("final_value"),
            outcome.alias("outcome"),
        )
    )


def _evaluate_runs(
    feed: DataFrame, messages: DataFrame, runs: DataFrame, detector: IqrDetector
) -> tuple[DataFrame, DataFrame]:
    """Return the detection results for each run's latest bucket, and the underlying materialized increments."""
    arrival_index = _ArrivalIndex(runs, BUCKET)
    feed_increments = arrival_index.feed_increments(
        mask_logged_out_actions(feed), "users_feed"
    )
    message_increments = arrival_index.increments(
        messages, count("*").alias("messages")
    )
    increments = materialize(union_by_name([feed_increments, message_increments]))
    run_buckets = arrival_index.latest_visible(
        increments, ["feed_rows", "messages"], days=1, keep=detector.reach + 1
    )
    series = repartition_by_keys(
        unpivot_metrics(
            _get_totals_as_of_run(run_buckets, increments, COUNT_METRICS), RUN_COLUMNS
        ),
        "run_id",
    )
    return detector.judge_latest(series, ["run_id", "metric"]), increments


def replay_report_runs(feed: DataFrame, runs: DataFrame, days: int) -> DataFrame:
    """Return one feed report per destination and date, with metrics as of the earliest run that produced it."""
    arrival_index = _ArrivalIndex(runs, DAY)
    increments = materialize(arrival_index.feed_increments(feed, "dau"))
    run_buckets = arrival_index.latest_visible(
        increments, ["feed_rows"], days=days, keep=1
    )
    first_run_buckets = first_by(run_buckets, ["destination", "ts"], RUN_ORDER)
    measures = ["dau", "views", "likes"]
    return _get_totals_as_of_run(first_run_buckets, increments, measures).select(
        "destination",
        to_date("ts").alias("date"),
        "run_id",
        *measures,
        ratio("likes", "views").alias("ctr"),
    )


class _ArrivalIndex:
    """Map ingestion times to the start times of ``runs``, for time buckets of a given ``width``."""

    def __init__(self, runs: DataFrame, width: timedelta) -> None:
        self._runs = runs
        self._width = width
        run_starts = runs.select(
            bucket_start("started_at", width).alias("slot"), "started_at"
        ).distinct()
        previous_start = lag("started_at").over(
            Window.partitionBy("slot").orderBy("started_at")
        )
        self._starts = broadcast_if_small(
            run_starts.withColumn("previous_start", previous_start)
        )

    def increments(self, events: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate events per bucket ``ts`` and ``seen_at``.

        ``seen_at`` is the ingestion time rounded up to the next run start or the end of its slot,
        whichever comes first. This rounding does not change which events are visible to any run.
        """
        ingested_at = col("ingested_at")
        is_next_start = (
            (col("arrival_slot") == col("slot"))
            & (ingested_at <= col("started_at"))
            & (col("previous_start").isNull() | (ingested_at > col("previous_start")))
        )
        seen_at = coalesce("started_at", col("arrival_slot") + lit(self._width))
        return (
            events.withColumn("arrival_slot", bucket_start(ingested_at, self._width))
            .join(self._starts, is_next_start, "left")
            .groupBy(
                bucket_start("time", self._width).alias("ts"), seen_at.alias("seen_at")
            )
            .agg(*aggregates)
        )

    def feed_increments(self, feed: DataFrame, user_count_col: str) -> DataFrame:
        """Compute row, view, like and distinct user increments, counting users at their first arrival per bucket."""
        first_arrivals = (
            feed.filter(has_user())
            .groupBy(bucket_start("time", self._width).alias("time"), "user_id")
            .agg(F.min("ingested_at").alias("ingested_at"))
        )
        return union_by_name(
            [
                self.increments(feed, count("*").alias("feed_rows"), *action_counts()),
                self.increments(first_arrivals, count("*").alias(user_count_col)),
            ]
        )

    def latest_visible(
        self,
        increments: DataFrame,
        required_measures: Sequence[str],
        days: int,
        keep: int,
    ) -> DataFrame:
        """Return each run's latest ``keep`` closed buckets with all ``required_measures`` positive at run start.

        Runs look back to midnight ``days`` days ago, which bounds each day's list of candidates.
        """
        first_seen = array(
            *[F.min(when(col(name) > 0, col("seen_at"))) for name in required_measures]
        )
        candidates = (
            increments.groupBy("ts")
            .agg(array_compact(first_seen).alias("first_seen"))
            .filter(size("first_seen") == len(required_measures))
            .withColumn(
                "visible_at",
                greatest(array_max("first_seen"), col("ts") + lit(self._width)),
            )
            .withColumn(
                "run_day",
                explode(sequence(to_date("ts"), date_add(to_date("ts"), days))),
            )
            .groupBy("run_day")
            .agg(
                sort_array(collect_list(struct("ts", "visible_at")), asc=False).alias(
                    "candidates"
                )
            )
        )
        visible_buckets = F.filter(
            "candidates", lambda bucket: bucket.visible_at <= col("started_at")
        )
        return (
            self._runs.withColumn("run_day", to_date("started_at"))
            .join(candidates, "run_day")
            .select(
                *RUN_COLUMNS,
                explode(F.slice(visible_buckets, 1, keep)["ts"]).alias("ts"),
            )
        )


def _get_totals_as_of_run(
    run_buckets: DataFrame, increments: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the increments visible at run start for each run and bucket in ``run_buckets``."""
    timeline = union_by_name(
        [increments, run_buckets.withColumn("seen_at", col("started_at"))]
    )
    cumulative_window = Window.partitionBy("ts").orderBy("seen_at")
    running_totals = [
        coalesce(F.sum(name).over(cumulative_window), lit(0)).alias(name)
        for name in measures
    ]
    return timeline.select(*RUN_COLUMNS, "ts", *running_totals).filter(
        col("run_id").isNotNull()
    )
