from itertools import combinations
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, lit, rand

from tallywatch.llm import embedding_duplicates, queries
from tallywatch.llm.embedding_duplicates import ForestConfig, cluster_embeddings
from tallywatch.llm.tasks import map_groups
from tests.comparison import assert_rows
from tests.llm.corpus import get_min_component_ids, read_sample_rows


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {name: lit(name) for name in ("node", "norm", "copies", "n_links")}
    )


def brute_force(rows):
    vectors = [np.array(vector or [0], float) for _, vector, _ in rows]
    with np.errstate(invalid="ignore"):
        vectors = [vector / np.linalg.norm(vector) for vector in vectors]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2] is not None
        and len(vectors[a]) == len(vectors[b])
        and vectors[a] @ vectors[b] >= 0.93
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(
            ids, degrees, get_min_component_ids(ids, edges)
        )
    ]


def generate_vector_pairs(n_pairs, mean_cosine, cosine=0.9301):
    """Generate unit vectors around the first axis. Rows ``n`` and ``n_pairs + n`` have similarity ``cosine``."""
    planes = np.linalg.qr(np.random.default_rng(3).normal(size=(n_pairs, 63, 2))).Q
    offset_cosine = (cosine - mean_cosine) / (1 - mean_cosine)
    offsets = np.concatenate(
        [planes @ [1, 0], planes @ [offset_cosine, np.sqrt(1 - offset_cosine**2)]]
    )
    return np.column_stack(
        [np.full(2 * n_pairs, np.sqrt(mean_cosine)), np.sqrt(1 - mean_cosine) * offsets]
    )


def test_clusters_duplicates_and_invalid_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    loose_clusters = [
        (centroids[n % 40] + rng.normal(0, 0.25, 16), n % 3) for n in range(500)
    ]
    dense_cluster = [(centroids[0] + rng.normal(0, 0.05, 16), 0) for _ in range(150)]
    arc = [(np.array([np.cos(n / 4), np.sin(n / 4)]), 0) for n in range(20)]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    vectors = [
        (v.tolist(), label)
        for v, label in loose_clusters + dense_cluster + arc + dense_cluster[:1] * 30
    ]
    vectors += [(vector, 0) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    rows = [(n, *vector) for n, vector in enumerate(vectors)]
    rows += [rows[1], (None, *vectors[2]), (None, [1.0], 9), (3, [-1.0], 9)]
    assert_rows(
        cluster_embeddings(make_embeddings_df(spark, rows), ForestConfig(leaf_size=48)),
        brute_force(rows),
    )


@pytest.mark.parametrize("cosine, least, most", [(0.9301, 0.99, 1), (0.9299, 0, 0)])
def test_deep_trees_find_pairs_just_above_threshold_and_none_below(
    spark, cosine, least, most
):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(1500, 64, 2))).Q
    vectors = np.concatenate(
        [planes @ [1, 0], planes @ [cosine, np.sqrt(1 - cosine**2)]]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    recall = (
        cluster_embeddings(make_embeddings_df(spark, rows), ForestConfig(leaf_size=40))
        .agg(avg("n_links"))
        .first()[0]
    )
    assert least <= recall <= most


@pytest.mark.parametrize("mean_cosine, n_scattered", [(0.8, 0), (0.88, 200)])
def test_deep_trees_have_high_recall_on_anisotropic_vectors(
    spark, mean_cosine, n_scattered
):
    vectors = np.r_[
        generate_vector_pairs(600, mean_cosine),
        np.random.default_rng(4).normal(size=(n_scattered, 64)),
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_degrees = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, rows), ForestConfig(n_trees=3, leaf_size=40)
    )
    actual_degrees = np.array([row.n_links for row in sorted(clusters_df.collect())])
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.99


def test_dense_cell_with_core_boundary_and_distant_vectors_matches_brute_force(spark):
    angles = np.r_[np.linspace(-0.18, 0.18, 200), np.linspace(-0.9, 0.9, 70)]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    rows = [(n, vector, 0) for n, vector in enumerate(vectors + vectors[::9])]
    assert_rows(
        cluster_embeddings(make_embeddings_df(spark, rows), ForestConfig(leaf_size=16)),
        brute_force(rows),
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_row_counts = []

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(embedding_duplicates, "map_groups", spy_map_groups)
    jittered = array(*[1 + rand(axis) / 20 for axis in range(16)]).alias("embedding")
    embeddings_df = spark.range(100_000).select(
        col("id").alias("vec_id"), jittered, lit(0).alias("label")
    )
    assert_rows(
        cluster_embeddings(embeddings_df).groupBy("n_links", "component_id").count(),
        [(99_999, 0, 100_000)],
    )
    assert tile_row_counts == [0]


def test_empty_input(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_source):
    expected = brute_force(
        read_sample_rows(sample_source, "embeddings", "vec_id", "embedding", "label")
    )
    assert_rows(queries.near_duplicate_embeddings(spark, sample_source), expected)
