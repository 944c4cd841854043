"""Tests comparing graph algorithms with single-machine reference implementations, with and without salting."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from tallywatch.graphs.communities import detect_communities
from tallywatch.graphs.components import connected_components
from tallywatch.graphs.flows import segment_flows
from tallywatch.graphs.influence import page_rank
from tallywatch.graphs.links import build_mutual_contact_edges, build_message_edges
from tallywatch.graphs.reach import find_reachable_from_top_sender
from tallywatch.operators import skew
from tallywatch.operators.profiles import get_latest_attributes
from tallywatch.sources.schemas import FEED, MESSAGES
from tests.builders import GREATEST_ID, LEAST_ID, make_action, make_df, make_message
from tests.comparison import assert_rows

IGNORED_PAIRS = [(None, 1), (1, None), (None, None), (1, 1), (999, 999)]


@pytest.fixture(params=["plain", "salted"], autouse=True)
def salting(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "HOT_ROWS", 4)
        monkeypatch.setattr(skew, "SALTS", 3)
        monkeypatch.setattr("tallywatch.graphs.reach.BROADCAST_ROWS", 1)


def create_messages_df(spark, pairs):
    return make_df(
        spark,
        MESSAGES.schema,
        [make_message(*pair, "2024-01-01") for pair in [*pairs, *IGNORED_PAIRS]],
    )


def to_bidirectional_edges(pairs):
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def compute_hop_distances(origin, pairs):
    distances, queue = {origin: 0}, [origin]
    for user in queue:
        for sender, receiver in pairs:
            if sender == user and receiver not in distances:
                distances[receiver] = distances[user] + 1
                queue.append(receiver)
    return distances


def test_components_span_long_chains_and_ignore_one_way_edges(spark):
    chain_edges = pairwise(random.Random(0).sample(range(100, 400), 120))
    star_edges = [(GREATEST_ID, user) for user in range(20)]
    mutual_edges = to_bidirectional_edges([*chain_edges, *star_edges, (LEAST_ID, 50)])
    edges_df = build_mutual_contact_edges(
        create_messages_df(spark, [*mutual_edges, *star_edges, (50, 0), (60, 61)])
    )

    degrees = Counter(user for user, _ in mutual_edges)
    components = {user: compute_hop_distances(user, mutual_edges) for user in degrees}
    expected = [
        (user, degrees[user], min(component), len(component))
        for user, component in components.items()
    ]
    assert_rows(connected_components(edges_df), expected)


def test_hub_does_not_merge_cliques_into_one_community(spark):
    cliques = [list(range(start, start + 6)) for start in range(10, 110, 10)]
    clique_edges = [pair for clique in cliques for pair in permutations(clique, 2)]
    hub_edges = to_bidirectional_edges(
        [(LEAST_ID, user) for clique in cliques for user in clique]
    )
    edges_df = build_mutual_contact_edges(
        create_messages_df(
            spark, [*clique_edges, *hub_edges, *to_bidirectional_edges([(500, 501)])]
        )
    )

    assignments = detect_communities(edges_df).collect()
    communities = defaultdict(set)
    for row in assignments:
        communities[row.community_id].add(row.user_id)
    assert sorted(sorted(members - {LEAST_ID}) for members in communities.values()) == [
        *cliques,
        [500, 501],
    ]
    assert all(
        community_id == min(members) for community_id, members in communities.items()
    )
    assert all(
        row.community_size == len(communities[row.community_id]) for row in assignments
    )


def test_communities_are_returned_only_after_convergence(spark):
    rng = random.Random(0)
    mutual_edges = set(
        to_bidirectional_edges(rng.sample(range(60), 2) for _ in range(90))
    )
    edges_df = build_mutual_contact_edges(create_messages_df(spark, mutual_edges))
    labels = {
        row.user_id: row.community_id for row in detect_communities(edges_df).collect()
    }
    for user, label in labels.items():
        votes = Counter(labels[dst] for src, dst in mutual_edges if src == user)
        assert votes[label] == max(votes.values())
    with pytest.raises(RuntimeError, match="still moved"):
        detect_communities(edges_df, most_sweeps=1)


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(0)
    senders = [LEAST_ID, *range(12)]
    dangling_nodes = [GREATEST_ID, 20, 21]
    pairs = [
        (rng.choice(senders), rng.choice(senders + dangling_nodes)) for _ in range(80)
    ] + [(30, 0)]
    pairs = [(sender, receiver) for sender, receiver in pairs if sender != receiver]

    out_degrees = Counter(sender for sender, _ in pairs)
    users = {user for pair in pairs for user in pair}
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users,
            sum(scores[user] for user in users if not out_degrees[user]) / len(users),
        )
        for sender, receiver in pairs:
            contributions[receiver] += scores[sender] / out_degrees[sender]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }
    assert_rows(
        page_rank(build_message_edges(create_messages_df(spark, pairs))), scores.items()
    )


def test_reachability_follows_edge_direction(spark):
    top_sender_edges = [
        (sender, receiver) for sender in (LEAST_ID, 7) for receiver in (1, 2, 3, 10)
    ]
    pairs = [
        *top_sender_edges,
        *pairwise(range(10, 19)),
        (18, LEAST_ID),
        (3, 12),
        (40, 1),
        *[(8, 1)] * 9,
    ]
    reachable_df = find_reachable_from_top_sender(
        build_message_edges(create_messages_df(spark, pairs))
    )
    assert_rows(
        reachable_df,
        [
            (user, LEAST_ID, hops)
            for user, hops in compute_hop_distances(LEAST_ID, pairs).items()
        ],
    )


def test_segment_flows_use_latest_sender_and_receiver_attributes(spark):
    feed_rows = [
        make_action(1, "2024-01-01", os="Old"),
        make_action(1, "2024-01-02"),
        make_action(2, "2024-01-01"),
    ]
    edges_df = build_message_edges(
        create_messages_df(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (3, 4)])
    )
    assert_rows(
        segment_flows(
            edges_df,
            get_latest_attributes(make_df(spark, FEED.schema, feed_rows)),
            ["os"],
        ),
        [
            ("os", "iOS", "iOS", 3, 2, 1.25),
            ("os", "iOS", "unknown", 1, 1, 0.625),
            ("os", "unknown", "unknown", 1, 1, 2.5),
        ],
    )
