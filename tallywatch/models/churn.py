"""Churn prediction for feed users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from tallywatch.functions.clock import DAY, date_literal
from tallywatch.functions.frames import union_by_name
from tallywatch.functions.measures import has_user, total, totals
from tallywatch.models.logistic import fit_logistic
from tallywatch.sources.scratch import keeps_only_result, materialize

LOOKBACK_DAYS = (3, 7, 14, 21)
MAX_LOOKBACK_DAYS = max(LOOKBACK_DAYS)


@keeps_only_result
def predict_churn(
    feed: DataFrame, messages: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """For each feed user seen before ``cutoff``, predict the probability of no feed visit within the horizon.

    The model is trained on a snapshot taken one horizon earlier, so all its labels are known by
    ``cutoff``. The returned ``churned`` column is the actual outcome, for evaluation only.
    """
    event_date = to_date("time").alias("date")
    daily_activity = (
        union_by_name(
            [
                feed.select("user_id", event_date, lit(1).alias("actions")),
                messages.select("user_id", event_date, lit(1).alias("messages")),
            ]
        )
        .filter(has_user())
        .groupBy("user_id", "date")
        .agg(*totals(["actions", "messages"]))
    )
    cutoffs = array(date_literal(cutoff - horizon_days * DAY), date_literal(cutoff))
    days_ago = datediff("cutoff", "date")
    is_past = days_ago > 0
    is_feed_active = col("actions") > 0
    has_messages = col("messages") > 0
    snapshots = materialize(
        daily_activity.withColumn("cutoff", explode(cutoffs))
        .filter(days_ago > -horizon_days)
        .groupBy("user_id", "cutoff")
        .agg(
            (count_if(is_feed_active & ~is_past) == 0).cast("int").alias("churned"),
            F.min(when(is_past & is_feed_active, days_ago)).alias("days_away"),
            F.max(when(is_past & is_feed_active, days_ago)).alias("days_known"),
            F.min(when(is_past, days_ago)).alias("days_silent"),
            total("actions", days_ago.between(1, MAX_LOOKBACK_DAYS)).alias("actions"),
            count_if(has_messages & days_ago.between(1, 7)).alias("writing_days"),
            *[
                count_if(is_feed_active & days_ago.between(1, n)).alias(
                    f"active_in_{n}"
                )
                for n in LOOKBACK_DAYS
            ],
        )
        .filter(col("days_away").isNotNull())
    )

    # Cap the day counts so that the longer history at the scoring cutoff does not cause feature drift.
    recency, tenure, idle_days = (
        least(n, lit(MAX_LOOKBACK_DAYS))
        for n in ("days_away", "days_known", "days_silent")
    )
    visit_rate = col(f"active_in_{MAX_LOOKBACK_DAYS}") / (tenure - recency + 3)
    features = [
        *map(log, (recency, tenure, idle_days)),
        *map(
            log1p,
            ("actions", "writing_days", *[f"active_in_{n}" for n in LOOKBACK_DAYS]),
        ),
        visit_rate,
        log1p(visit_rate * (idle_days - 1)),
    ]
    is_current = col("cutoff") == date_literal(cutoff)
    probability = fit_logistic(
        snapshots.filter(~is_current), "churned", features, penalty=0.01
    )
    return snapshots.filter(is_current).select(
        "user_id", "churned", probability.alias("probability")
    )
