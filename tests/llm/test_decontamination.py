import random
import re

import pytest

from tallywatch.llm import queries, queries_sql
from tallywatch.llm.decontamination import find_contamination, drop_contaminated
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (10, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (2, "Short item!"),
    (2, "x" * 90),
    (None, "nul bytes"),
    (3, None),
    (4, "?"),
]


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows, ("item_id", "text"))


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window):
    for doc_id, text in rows:
        doc_words, hit_positions, item_ids = words(text), set(), set()
        for item_id, item_words in (
            (item_id, words(item_text))
            for item_id, item_text in items
            if words(item_text)
        ):
            size = min(window, len(item_words))
            ngrams = [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            for start in (
                start
                for start in range(len(doc_words))
                if doc_words[start : start + size] in ngrams
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
        yield doc_id, len(doc_words), sorted(hit_positions), sorted(
            str(item_id) for item_id in item_ids - {None}
        )


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_edge_cases_match_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    nine_words, ten_words = (
        " ".join(BENCHMARK_ITEM.split()[3 : 3 + count]) for count in (9, 10)
    )
    rows = make_edge_case_rows(
        f"{generate_text(2, 50_000)} {BENCHMARK_ITEM}",
        nine_words,
        ten_words.replace(" ", ",\n"),
        "SHORT-item",
        "x" * 89,
        "x" * 90,
    )
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        part_bytes=part_bytes,
    )
    assert_rows(result_df, brute_force(rows, BENCHMARK_ITEMS, 10))


def test_search_shifts_skip_no_matches_with_small_alphabet(spark):
    rng = random.Random(5)

    def generate_rows(count, lengths):
        return [
            (n, " ".join(rng.choices("abc", k=rng.choice(lengths))))
            for n in range(count)
        ]

    rows = generate_rows(80, range(600))
    items = generate_rows(12, range(4, 12))
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window=7
    )
    assert_rows(result_df, brute_force(rows, items, 7))


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = (
        make_documents_df(spark, [(1, "short"), (2, "item")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)).count()
        == 2
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, BENCHMARK_ITEM), (2, "clean"), (2, "clean"), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, docs_df.filter("doc_id IS DISTINCT FROM 1").collect())


def test_empty_tables(spark):
    assert_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, 2, [], [])],
    )
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_query_matches_reference_sql_without_shuffle(spark, sample_source):
    result_df = queries.benchmark_contamination(spark, sample_source)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, sample_source)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
