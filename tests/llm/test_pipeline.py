"""End-to-end pipeline tests on a synthetic corpus with a made-up toxic word and one test case per stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallywatch.llm import queries
from tallywatch.llm.__main__ import main
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents_df, generate_text

PASSAGE = generate_text(1001, 80)
ITEM = generate_text(1002, 20)
CLEAN_DOCS = [
    *((n, generate_text(n, 60)) for n in range(200)),
    (None, generate_text(200, 60)),
    (7, generate_text(201, 20_000)),
    (300, None),
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} blorf {generate_text(-n - 9000, 20)} blorf")
    for n in range(400, 440)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (500, CLEAN_DOCS[1][1]),
    (501, f"{CLEAN_DOCS[2][1]} more"),
    (502, ""),
]
REPEATED_PASSAGE_DOCS = [
    (600, f"{generate_text(600, 60)} ({PASSAGE})"),
    (601, f"{generate_text(601, 60)} [{PASSAGE}]"),
]
CONTAMINATED_DOCS = [(700, f"{generate_text(700, 40)} {ITEM}")]


def write_corpus(spark, corpus_dir, rows, labels):
    make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make_documents_df(spark, [(1, ITEM)], ("item_id", "text")).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    labels = [(doc_id, 0) for doc_id in range(150)] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:30]
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + REPEATED_PASSAGE_DOCS
        + CONTAMINATED_DOCS,
        labels,
    )


def test_each_stage_removes_expected_content_and_preserves_schema(
    spark, source, monkeypatch
):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs_df, source_dir):
            stage_inputs.append(
                (docs_df.dtypes, docs_df.filter("n_chars <=> length(text)").count())
            )
            return stage(spark, docs_df, source_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(f)) for name, f in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, source)

    expected_dtypes = queries.table(spark, source, "documents").dtypes
    assert stage_inputs == [
        (expected_dtypes, count) for count in (250, 210, 206, 206, 205)
    ]
    encode = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    ).encode
    expected = [
        (doc_id, encode((text or "").replace(PASSAGE, "")))
        for doc_id, text in CLEAN_DOCS + REPEATED_PASSAGE_DOCS
    ]
    assert_rows(result_df, [(doc_id, len(ids), ids, True) for doc_id, ids in expected])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


def test_cli_runs_query(spark, source, target, monkeypatch):
    monkeypatch.setattr("tallywatch.llm.__main__.build_session", lambda _: spark)
    main(["benchmark_contamination", "--source", source, "--output", target])
    assert_rows(
        spark.read.parquet(target).filter("contaminated").select("doc_id", "n_hit"),
        [(700, 20)],
    )
