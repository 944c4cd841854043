"""Message flows aggregated by sender and receiver segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tallywatch.functions.measures import total
from tallywatch.functions.segments import DIMENSIONS, segment_value
from tallywatch.operators.skew import find_hot_keys, salted_join
from tallywatch.sources.scratch import keeps_only_result, materialize

ENDPOINT_COLUMNS = {"sender": "user_id", "receiver": "receiver_id"}


@keeps_only_result
def segment_flows(
    links: DataFrame, users: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count messages and user pairs between the segments of each dimension, given one attribute row per user.

    ``affinity`` is the ratio of observed messages to those expected if sender and receiver segments were
    independent; above 1, the senders favour these receivers.
    """
    links = materialize(links)
    users = materialize(users.select("user_id", *dimensions))
    enriched = links
    for endpoint, key in ENDPOINT_COLUMNS.items():
        attributes = users.toDF(key, *[f"{endpoint}_{name}" for name in dimensions])
        hubs = find_hot_keys(links.groupBy(key).count(), key, "count")
        enriched = salted_join(enriched, attributes, key, hubs, "left")

    def build_segment_pair(name: str) -> Column:
        values = [
            segment_value(f"{endpoint}_{name}").alias(f"{endpoint}_value")
            for endpoint in ENDPOINT_COLUMNS
        ]
        return struct(lit(name).alias("dimension"), *values)

    def sum_messages(*partition_cols: str) -> Column:
        return F.sum("messages").over(Window.partitionBy("dimension", *partition_cols))

    expected = sum_messages("sender_value") * (
        sum_messages("receiver_value") / sum_messages()
    )
    return (
        enriched.select(inline(array(*map(build_segment_pair, dimensions))), "messages")
        .groupBy("dimension", "sender_value", "receiver_value")
        .agg(total("messages").alias("messages"), count("*").alias("pairs"))
        .withColumn("affinity", col("messages") / expected)
    )
