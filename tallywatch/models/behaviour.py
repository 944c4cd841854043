"""User segmentation with k-means on each user's views, likes, and sent and received messages."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    collect_set,
    count,
    lit,
    log1p,
    struct,
)

from tallywatch.operators.profiles import LIFETIME_COUNTS, compute_lifetime_counts
from tallywatch.sources.scratch import keeps_only_result, materialize

POINTS_PER_TASK = 250_000
MAX_ITERATIONS = 100
MIN_TASKS = 8
DECIMALS = 9

Centre = Sequence[float]


@keeps_only_result
def behaviour_segments(
    feed: DataFrame, messages: DataFrame, segments: int = 5
) -> DataFrame:
    """Cluster users on log-transformed lifetime counts and return each user's counts and ``segment``.

    Users with identical counts are deduplicated into one weighted point, which makes training much cheaper.
    """
    user_counts = materialize(compute_lifetime_counts(feed, messages))
    points = materialize(
        user_counts.groupBy(*LIFETIME_COUNTS).agg(count("*").alias("users"))
    )
    num_points = points.count()
    if num_points < 2:
        return user_counts.withColumn("segment", lit(0))
    num_clusters = min(segments, num_points)
    centres = _reseed_empty_segments(
        points, _fit_centres(points, num_points, num_clusters), num_clusters
    )
    return user_counts.withColumn("segment", _nearest_centre(centres)["segment"])


def _feature_vector() -> Column:
    return array(*map(log1p, LIFETIME_COUNTS))


def _fit_centres(points: DataFrame, num_points: int, num_clusters: int) -> list[Centre]:
    # K-means initialization samples by position, so partitioning and row order must depend only on the data.
    num_partitions = max(MIN_TASKS, num_points // POINTS_PER_TASK)
    partitioned = points.repartition(
        num_partitions, *LIFETIME_COUNTS
    ).sortWithinPartitions(*LIFETIME_COUNTS)
    vectors = partitioned.withColumn("features", array_to_vector(_feature_vector()))
    model = KMeans(
        k=num_clusters, weightCol="users", seed=0, maxIter=MAX_ITERATIONS, tol=5e-3
    ).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"k-means had not converged after {MAX_ITERATIONS} steps", stacklevel=2
        )
    return sorted(centre.round(DECIMALS).tolist() for centre in model.clusterCenters())


def _reseed_empty_segments(
    points: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Reseed each empty cluster with the point farthest from its nearest centre."""
    while True:
        nearest = _nearest_centre(centres)
        non_empty_clusters, farthest = points.agg(
            collect_set(nearest["segment"]),
            F.max(struct(nearest["distance"], _feature_vector().alias("point"))),
        ).first()
        if len(non_empty_clusters) == num_clusters:
            return centres
        centres = [
            *(centres[index] for index in sorted(non_empty_clusters)),
            farthest.point,
        ]


def _nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centre and its index as ``segment``."""

    def squared_distance(centre: Centre) -> Column:
        return sum(
            (log1p(name) - coordinate) ** 2
            for name, coordinate in zip(LIFETIME_COUNTS, centre)
        )

    candidates = [
        struct(squared_distance(centre).alias("distance"), lit(index).alias("segment"))
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))
