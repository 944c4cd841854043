"""Messenger health: unanswered messages per 15-minute bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallywatch.functions.clock import BUCKET, HOUR, MICROSECOND, from_instant
from tallywatch.functions.measures import (
    is_between_distinct_users,
    has_user,
    ratio,
    total,
)
from tallywatch.operators.activity import explode_message_directions
from tallywatch.operators.skew import (
    SALT,
    replicate_hot_keys,
    find_frequent_values,
    salted,
)
from tallywatch.sources.schemas import BIGINT, DOUBLE, MESSAGES, TIME, build_schema
from tallywatch.sources.scratch import cached
from tallywatch.streaming.lateness import EVENT_TIME
from tallywatch.streaming.sliding import SlidingWindowJob

REPLY_TIMEOUT = HOUR
CONVERSATION_KEY = ("hour", "user_id", "other_id")
HOT_KEY_SHARE = 0.005


class UnansweredMessages(SlidingWindowJob):
    """Publish each bucket's share of messages that get no reply within an hour.

    A stream self-join would pair every message in a high-volume conversation with every reply.
    Instead, each window spans a bucket plus the following hour, and a message at ``t`` is compared
    with only two replies: the last one in the same clock hour, which counts if it is after ``t``,
    and the first one after that hour, which counts if it is no later than ``t`` plus an hour.
    """

    inputs = (MESSAGES,)
    name = "unanswered_messages"
    schema = build_schema(
        ts=TIME, messages=BIGINT, unanswered=BIGINT, unanswered_share=DOUBLE
    )
    time_column = "ts"

    def closed_rows(self) -> DataFrame:
        messages_df = self.landing.stream(MESSAGES).filter(is_between_distinct_users())
        return self.held_until_closed(
            messages_df, BUCKET + REPLY_TIMEOUT, "user_id", "receiver_id", EVENT_TIME
        )

    def publish(self, closed_df: DataFrame, batch_id: int) -> None:
        with cached(
            _extract_messages_and_replies(closed_df.filter(has_user()))
        ) as conversations_df:
            self.store(_count_unanswered_per_bucket(conversations_df), batch_id)


def _extract_messages_and_replies(closed_df: DataFrame) -> DataFrame:
    """Aggregate each conversation into message counts by ``sent_at`` and one reply row with a null ``sent_at``.

    Only messages sent in a window's first bucket are counted. Windows that start in the same ``hour``
    share the reply row. Times are microsecond offsets from that hour.
    """
    start_micros = unix_micros("start")
    event_micros = unix_micros(EVENT_TIME)
    hour = start_micros - pmod(start_micros, lit(REPLY_TIMEOUT // MICROSECOND))
    in_first_bucket = event_micros - start_micros < BUCKET // MICROSECOND
    offset = col("offset")
    is_sent = col("is_sent")
    in_same_hour = offset < REPLY_TIMEOUT // MICROSECOND
    return (
        explode_message_directions(
            closed_df,
            hour.alias("hour"),
            (event_micros - hour).alias("offset"),
            in_first_bucket.alias("is_due"),
        )
        .filter(~is_sent | col("is_due"))
        .groupBy(*CONVERSATION_KEY, when(is_sent, offset).alias("sent_at"))
        .agg(
            count("*").alias("messages"),
            F.max(when(~is_sent & in_same_hour, offset)).alias("last_early"),
            F.min(when(~is_sent & ~in_same_hour, offset)).alias("first_late"),
        )
    )


def _count_unanswered_per_bucket(conversations_df: DataFrame) -> DataFrame:
    """Count unanswered messages per bucket by joining each to its two candidate replies, salting hot keys."""
    keyed_df = conversations_df.withColumn("conversation", xxhash64(*CONVERSATION_KEY))
    sent_at = col("sent_at")
    messages_df = keyed_df.filter(sent_at.isNotNull()).drop("last_early", "first_late")
    replies_df = keyed_df.filter(sent_at.isNull()).drop("sent_at", "messages")
    hot_keys = find_frequent_values(messages_df, "conversation", HOT_KEY_SHARE)
    is_answered = (col("last_early") > sent_at) | (
        col("first_late") <= sent_at + REPLY_TIMEOUT // MICROSECOND
    )
    bucket = timestamp_micros(col("hour") + sent_at - sent_at % (BUCKET // MICROSECOND))
    return (
        salted(messages_df, "conversation", hot_keys)
        .join(
            replicate_hot_keys(replies_df, "conversation", hot_keys),
            [*CONVERSATION_KEY, SALT],
            "left",
        )
        .groupBy(from_instant(bucket).alias("ts"))
        .agg(
            total("messages").alias("messages"),
            (total("messages") - total("messages", is_answered)).alias("unanswered"),
        )
        .withColumn("unanswered_share", ratio("unanswered", "messages"))
    )
