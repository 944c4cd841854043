"""Queries on the sender-to-receiver messaging graph."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.graphs.communities import detect_communities
from tallywatch.graphs.components import connected_components
from tallywatch.graphs.flows import segment_flows
from tallywatch.graphs.influence import page_rank
from tallywatch.graphs.links import build_mutual_contact_edges, build_message_edges
from tallywatch.graphs.reach import find_reachable_from_top_sender
from tallywatch.operators.profiles import get_latest_attributes
from tallywatch.sources.inputs import read_events, read_messages


def contact_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the mutual contact graph."""
    return connected_components(
        build_mutual_contact_edges(read_messages(spark, source))
    )


def contact_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities in the mutual contact graph."""
    return detect_communities(build_mutual_contact_edges(read_messages(spark, source)))


def user_influence_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's PageRank, with edges weighted by message count."""
    return page_rank(build_message_edges(read_messages(spark, source)))


def broadcast_reach(spark: SparkSession, source: str) -> DataFrame:
    """Return the hop count to every user reachable from the sender with the highest out-degree."""
    return find_reachable_from_top_sender(
        build_message_edges(read_messages(spark, source))
    )


def message_flow_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate message flows between segments by OS, gender and age, using each user's latest attributes."""
    feed, messages = read_events(spark, source)
    return segment_flows(build_message_edges(messages), get_latest_attributes(feed))
