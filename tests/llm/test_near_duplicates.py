import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallywatch.llm import darts, near_duplicates, queries
from tallywatch.llm.arrays import mix64
from tallywatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    get_min_component_ids,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force(rows):
    shingle_counts = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        shingle_counts.append(
            Counter(
                tuple(words[n : n + 5]) or text or ""
                for n in range(max(len(words) - 4, 1))
            )
        )
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(row_index)
    candidate_pairs = {
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    }
    overlaps = {
        (a, b): (shingle_counts[a] & shingle_counts[b]).total()
        for a, b in candidate_pairs
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (shingle_counts[a].total() + shingle_counts[b].total() - n) >= 0.8
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in zip(ids, get_min_component_ids(ids, edges))
    ]


@pytest.mark.parametrize(
    "n_elements, scale", [(2, 0.01), (3, 1e6), (40, 3), (30_000, 1)]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(n_elements, scale):
    weights = np.random.default_rng(n_elements).exponential(scale, (2, n_elements))
    elements = np.tile(mix64(np.arange(1, n_elements + 1, dtype=np.uint64)), 2)
    left, right = darts.minhash_signatures(
        elements, weights.ravel(), np.arange(3) * n_elements, 4096
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


@pytest.mark.parametrize("leaders", [2, 0])
def test_clusters_near_threshold_match_brute_force_with_or_without_leaders(
    spark, monkeypatch, leaders
):
    monkeypatch.setattr(near_duplicates, "LEADERS_TRIED", leaders)
    variants = [
        apply_random_edits(generate_text(1, 200), n, 1 + n % 5) for n in range(120)
    ]
    sliding_windows = [
        " ".join(generate_text(2, 400).split()[n : n + 150]) for n in range(0, 200, 10)
    ]
    words = [f"w{n}" for n in range(104)]
    at_threshold = [" ".join(words[:84]), " ".join(words)]
    below_threshold = " ".join(words[21:])
    long_texts = [
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 1, 300),
    ]
    repetitive_texts = ["spam and eggs " * count for count in (100, 90, 30)]
    rows = make_edge_case_rows(
        *variants,
        *sliding_windows,
        *at_threshold,
        below_threshold,
        *long_texts,
        *repetitive_texts,
        "Two words",
        "two, WORDS!",
    )
    assert_rows(
        cluster_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(block_rows=16)
        ),
        brute_force(rows),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(4, 200)
    expected = [(3, text), (7, generate_text(5, 50)), (8, None), (None, "alone")]
    duplicates = [
        (3, text),
        (None, apply_random_edits(text, 1, 1)),
        (9, text),
        (5, apply_random_edits(text, 2, 2)),
        (10, ""),
        (None, "alone"),
    ]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, duplicates + expected)),
        make_documents_df(spark, expected).collect(),
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_source):
    expected = brute_force(
        read_sample_rows(sample_source, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicate_documents(spark, sample_source), expected)
