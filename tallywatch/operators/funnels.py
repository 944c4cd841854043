"""Conversion funnels for new users, from their first view to a conversation."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from tallywatch.functions.clock import HOUR, has_valid_event_time, seconds_between
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import (
    is_between_distinct_users,
    has_user,
    is_like,
    is_view,
    ratio,
)
from tallywatch.operators.skew import find_hot_keys, salted_join
from tallywatch.sources.scratch import materialize, workspace


def compute_activation_funnel(
    feed: DataFrame,
    messages: DataFrame,
    conversion_window: timedelta = timedelta(days=7),
) -> DataFrame:
    """Run :func:`compute_funnel` over four steps: view a post, like a post, send a message and receive one.

    Rows with an invalid event time and self-addressed messages are ignored.
    """
    actions = feed.filter(has_user() & has_valid_event_time())
    sent = messages.filter(is_between_distinct_users() & has_valid_event_time())
    received = sent.withColumn("user_id", col("receiver_id"))
    views = actions.filter(is_view())
    likes = actions.filter(is_like())
    return compute_funnel(
        {"view": views, "like": likes, "send": sent, "receive": received},
        conversion_window,
    )


def compute_funnel(
    steps: Mapping[str, DataFrame], conversion_window: timedelta
) -> DataFrame:
    """Count the users who reach each step, in cohorts by the date they first entered the funnel.

    ``steps`` maps step names to events with ``user_id`` and ``time``. A step counts if it occurs no
    earlier than the previous step and less than ``conversion_window`` after the first. To avoid a sort,
    each step's events are joined to the user's previous step time, with salting for hot keys.
    """
    first_step, *later_steps = (
        events.select("user_id", "time") for events in steps.values()
    )
    time, start = col("time"), col("start")
    with workspace(first_step.sparkSession) as store:
        users = union_by_name(
            [first_step.withColumn("start", time), *later_steps]
        ).groupBy("user_id")
        users = store(
            users.agg(F.min(start).alias("start"), count("*").alias("events")).dropna()
        )
        hot_keys = find_hot_keys(users, "user_id", "events")
        users_by_step = [users.select("user_id", "start", start.alias("reached_at"))]
        for events in later_steps:
            joined = salted_join(events, users_by_step[-1], "user_id", hot_keys)
            qualifying_events = joined.filter(
                (time >= col("reached_at")) & (time - start < conversion_window)
            )
            users_by_step.append(
                store(
                    qualifying_events.groupBy("user_id", "start").agg(
                        F.min(time).alias("reached_at")
                    )
                )
            )
        user_steps = union_by_name(
            df.withColumn("step", lit(step))
            for step, df in enumerate(users_by_step, start=1)
        )
        return materialize(_aggregate_by_cohort(user_steps, list(steps)))


def _aggregate_by_cohort(user_steps: DataFrame, step_names: list[str]) -> DataFrame:
    """Return one row per cohort and step, including steps that no user reached."""
    elapsed_hours = seconds_between("start", "reached_at") / HOUR.total_seconds()
    step_aggregates = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("action"),
            count_if(col("step") == step).alias("users"),
            avg(when(col("step") == step, elapsed_hours)).alias("mean_hours"),
        )
        for step, name in enumerate(step_names, start=1)
    ]
    previous_step_users = lag("users").over(
        Window.partitionBy("cohort_date").orderBy("step")
    )
    return (
        user_steps.groupBy(to_date("start").alias("cohort_date"))
        .agg(array(*step_aggregates).alias("steps"))
        .select("cohort_date", inline("steps"))
        .withColumn("conversion", ratio("users", previous_step_users))
        .select("cohort_date", "step", "action", "users", "conversion", "mean_hours")
    )
