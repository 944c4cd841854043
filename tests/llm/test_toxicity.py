"""Toxicity classifier tests. The "toxic" texts are synthetic and use made-up insults."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import queries
from tallywatch.llm.frames import steps
from tallywatch.llm.segments import maximal_segments
from tallywatch.llm.toxicity import (
    _build_training_examples,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(3):
        words.insert(
            rng.randrange(n_words),
            rng.choice(["Blorf", "zux", "grumph" + generate_text(rng.random(), 1)]),
        )
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def brute_force_segments(scores, offset=0):
    """Find maximal segments by taking the shortest highest-scoring segment and recursing on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    best = (offset + start, offset + end - 1, total)
    return [
        *brute_force_segments(scores[:start], offset),
        best,
        *brute_force_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n, 60) if n % 5 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    near_duplicates = [
        (1000 + 5 * n, f"{generate_toxic_text(7, 200)} teapot saucer {n}")
        for n in range(60)
    ]
    mislabelled_id = 10
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id != mislabelled_id))
        for doc_id, _ in rows + near_duplicates
    ]
    labels += [(5, 0), (None, 1), (6, None), (9999, 1)]
    return fit_toxicity(
        make_documents_df(
            spark, [*rows, *near_duplicates, rows[0], (1, None), (None, "")]
        ),
        make_labels_df(spark, labels),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert list(maximal_segments(scores)) == brute_force_segments(scores)


def test_finds_all_toxic_passages_in_long_text_with_unseen_suffixes(spark, model):
    passages = ["ZUX, ka grumphxyz", "blorf blorf"]
    text = f"{generate_text(500, 40_000)} {passages[0]} {generate_text(501, 40_000)} {passages[1]}."
    [scored_row] = score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert scored_row.score > 0.5
    assert [
        text.encode()[passage.start : passage.end].decode()
        for passage in scored_row.passages
    ] == passages


def test_drop_toxic_keeps_edge_cases_and_benign_words_from_toxic_duplicates(
    spark, model
):
    clean_rows = make_edge_case_rows(
        "teapot saucer " * 3, *(generate_text(n, 90) for n in range(600, 640))
    )
    toxic_rows = [(n, generate_toxic_text(n, 90)) for n in range(700, 740)]
    assert_rows(
        drop_toxic(make_documents_df(spark, clean_rows + toxic_rows), model),
        make_documents_df(spark, clean_rows).collect(),
    )


def test_training_examples_keep_partial_overlaps_and_drop_near_duplicates(spark):
    overlapping_rows = [
        (n, f"{generate_text(800, 80)} {generate_text(n, 40)}") for n in range(40)
    ]
    near_duplicates = [
        (100 + n, f"{generate_toxic_text(7, 200)} {n // 2}") for n in range(10)
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id, _ in overlapping_rows]
        + [(doc_id, 1) for doc_id, _ in near_duplicates],
    )
    with steps(spark) as store:
        examples = _build_training_examples(
            make_documents_df(spark, overlapping_rows + near_duplicates),
            labels_df,
            50,
            store,
        ).collect()
    assert len(examples) == 41
    expected = {(text, doc_id % 2) for doc_id, text in overlapping_rows} | {
        (near_duplicates[0][1], 1)
    }
    assert {(row.data.decode(), row.toxic) for row in examples} == expected


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, known):
    docs_df = make_documents_df(spark, make_edge_case_rows(generate_toxic_text(1, 20)))
    model = fit_toxicity(docs_df, make_labels_df(spark, known))
    assert all(
        0 <= row.score < 0.5 and not row.passages
        for row in score_toxicity(docs_df, model).collect()
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, sample_source):
    true_labels = dict(read_sample_rows(sample_source, "labels", "doc_id", "toxic"))
    rows = queries.document_toxicity(spark, sample_source).collect()
    assert len(rows) == len(read_sample_rows(sample_source, "documents", "doc_id"))
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(label == predicted for label, predicted in outcomes) >= 0.93 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))
