"""Exact similarity links within cells of vectors too dense to split, pruning most pairwise comparisons.

Pruning relies on the triangle inequality for angles. Core vectors lie within half the threshold angle
of the cell's centre, so they form a clique whose links can be counted without comparing pairs. Far
vectors lie beyond 1.5 times that angle and cannot link to the core. Only the rim, the zone between
the two, has to be compared with the core.
"""

from math import acos, cos, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, max_by, struct, when

from tallywatch.llm.linking import assign_block
from tallywatch.sources.scratch import Materializer

# Vectors within floating-point error of a zone boundary are assigned to the rim.
ROUNDING_MARGIN = 1e-9


def classify_zone(similarity: Column, threshold: float) -> Column:
    """Return ``core``, ``rim`` or ``far`` based on cosine similarity to the centre. Null maps to ``rim``."""
    angle = acos(threshold)
    return (
        when(similarity > cos(angle / 2) + ROUNDING_MARGIN, "core")
        .when(similarity < cos(min(1.5 * angle, pi)) - ROUNDING_MARGIN, "far")
        .otherwise("rim")
    )


def assign_cliques(members_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each core ``node`` with its ``clique`` (the minimum node id) and ``n_links`` within it.

    A node in several cores is assigned to the largest cell, so that no link is counted twice.
    """
    largest_cell = F.max(struct("size", "cell"))["cell"].alias("cell")
    core_df = (
        members_df.filter("zone = 'core'").groupBy("node", "copies").agg(largest_cell)
    )
    totals_df = materializer(
        core_df.groupBy("cell").agg(
            F.min("node").alias("clique"), F.sum("copies").alias("total")
        )
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return materializer(
        core_df.join(totals_df, "cell").select("node", "clique", n_links)
    )


def assign_blocks(
    members_df: DataFrame,
    cliques_df: DataFrame,
    block_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Assign each ``node`` of a ``cell`` to a ``block``, to be compared with the first ``n_partners`` blocks.

    Blocks are ordered rim, far, then the core's largest clique. Other cliques are treated as rim.
    """
    members_df = members_df.join(cliques_df, "node", "left").withColumn(
        "clique", expr("IF(zone = 'core', clique, NULL)")
    )
    core_count = F.max(expr("IF(zone = 'core', count, 0)"))
    far_count = F.sum(expr("IF(zone = 'far', count, 0)"))
    layouts_df = (
        members_df.groupBy("cell", "zone", "clique")
        .count()
        .groupBy("cell")
        .agg(
            max_by("clique", expr("IF(zone = 'core', count, 0)")).alias("largest"),
            ceil((F.sum("count") - core_count - far_count) / block_rows).alias("n_rim"),
            ceil(far_count / block_rows).alias("n_far"),
            ceil(core_count / block_rows).alias("n_core"),
        )
    )
    n_rim = col("n_rim")
    n_far = col("n_far")
    n_core = col("n_core")
    is_core = col("clique") == col("largest")
    is_far = col("zone") == "far"
    block = (
        when(is_core, n_rim + n_far + assign_block(n_core))
        .when(is_far, n_rim + assign_block(n_far))
        .otherwise(assign_block(n_rim))
    )
    n_partners = (
        when(is_core, n_rim)
        .when(is_far, n_rim + n_far)
        .otherwise(n_rim + n_far + n_core)
    )
    blocks_df = members_df.join(materializer(layouts_df), "cell").withColumns(
        {"block": block, "n_partners": n_partners}
    )
    return blocks_df.filter("n_partners > 0").select(
        "node", "cell", "block", "n_partners"
    )
