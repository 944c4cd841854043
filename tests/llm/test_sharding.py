import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallywatch.llm import queries
from tallywatch.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_sample_rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


@pytest.mark.parametrize("n_dimensions, bits", [(1, 5), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    points = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_grid_is_sharded_into_squares_and_filter_prunes_partitions(spark, target):
    grid_df = spark.range(1024).selectExpr(
        "id % 32 AS x", "format_string('%02d', id DIV 32) AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], 16)
    for rows in group_by_shard(sharded_df).values():
        assert len({row.x for row in rows}) == len({row.y for row in rows}) == 8
    write_shards(sharded_df, ["x", "y"], target)
    filtered_df = read_shards(spark, target, {"x": (9, 10), "y": ("03", "04")})
    assert_rows(filtered_df.select("x", "y"), product((9, 10), ("03", "04")))
    assert (
        "PartitionFilters: [isnotnull(shard"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_cases_and_many_duplicate_rows_are_distributed_evenly(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows("x" * 300_000) + [(5, "same")] * 100
    ).withColumn("shard", lit("old"))
    sharded_df = assign_shards(docs_df, ["doc_id", "text", "a.b"], 7)
    assert {len(rows) for rows in group_by_shard(sharded_df).values()} == {17}
    assert_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard").collect())


def test_weighted_shards_are_within_one_row_of_the_mean(spark):
    df = spark.range(500).selectExpr("id", "nullif(id % 50, 1) AS size")
    shards = group_by_shard(assign_shards(df, ["size"], 4, "size"))
    sizes = [sum(row.size or 1 for row in rows) for rows in shards.values()]
    assert len(sizes) == 4 and all(abs(size - sum(sizes) / 4) < 50 for size in sizes)


def test_empty_input_produces_no_shards(spark, target):
    write_shards(
        assign_shards(make_documents_df(spark, []), ["doc_id"], 4), ["doc_id"], target
    )
    assert read_shards(spark, target, {"doc_id": (0, 9)}).isEmpty()


def test_query_assigns_all_documents_to_balanced_shards(spark, sample_source):
    result_df = queries.document_shards(spark, sample_source)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_sample_rows(
            sample_source, "documents", "doc_id", "text"
        )
    ]
    assert_rows(
        result_df.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(t) + 1, zlib.crc32(t)) for doc_id, t in texts],
    )
    counts = {shard: len(rows) for shard, rows in group_by_shard(result_df).items()}
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
