import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallywatch.llm import queries
from tallywatch.llm import token_counts as counting
from tallywatch.llm.chunks import prefix_scan
from tallywatch.llm.piece_coding import decode_ids, encode_documents
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    " ",
    "    ",
    " " * 15,
    "a",
    "in",
    "ing",
    "the",
    "=",
    "--",
    "\n",
    "\r",
    ".",
    "é",
    "語",
    "🙂",
    "▁",
    "0",
]


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def transducer(model_file):
    return counting.Transducer(Path(model_file).read_bytes())


def make_tokenizer_edge_cases():
    rng = random.Random(3)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=120)) for _ in range(30)]
    return make_edge_case_rows(
        generate_text(1, 50),
        generate_text(2, 6000),
        generate_text(3, 200).replace(" ", ""),
        "=" * 333,
        *random_texts,
    )


def make_unigram_model(scores):
    """Serialize a synthetic unigram model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, 2),
        *((f"<0x{b:02X}>", 0, 6) for b in range(256)),
        *((p, s, 1) for p, s in scores.items()),
    ]
    pieces = (
        encode_field(1, p.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for p, score, piece_type in entries
    )
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_preserves_order(length):
    letters = "abcdefghi"[:length]
    assert prefix_scan(letters, str.__add__) == [
        letters[: n + 1] for n in range(length)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), min_size=1).map("".join),
    st.integers(1, 9),
)
def test_composed_state_maps_match_sentencepiece_count_for_any_chunk_size(
    transducer, library, text, chunk_size
):
    normalized = transducer.model.normalize(text.encode())
    state_maps = [
        transducer.state_map(normalized[start : start + chunk_size])
        for start in range(0, len(normalized) + 1, chunk_size)
    ]
    assert transducer.prefix_totals(state_maps)[-1] == len(library.encode(text))


def test_transition_cache_eviction_preserves_token_count(
    monkeypatch, transducer, library
):
    monkeypatch.setattr(counting, "MAX_TRANSITIONS", 20)
    state_map = transducer.state_map(
        transducer.model.normalize(generate_text(4, 300).encode())
    )
    assert transducer.prefix_totals([state_map]) == [
        len(library.encode(generate_text(4, 300)))
    ]


@pytest.mark.parametrize("chunk_chars", [17, 1 << 14])
def test_counts_ids_and_decoded_texts_match_sentencepiece(
    spark, model_file, library, chunk_chars
):
    docs_df = make_documents_df(spark, make_tokenizer_edge_cases())
    expected = [
        (doc_id, len((text or "").encode()), library.encode(text or ""))
        for doc_id, text in make_tokenizer_edge_cases()
    ]
    counts_df = counting.count_tokens(docs_df, model_file, chunk_chars).drop(
        "prefix_tokens"
    )
    assert_rows(
        counts_df, [(doc_id, n_bytes, len(ids)) for doc_id, n_bytes, ids in expected]
    )
    encoded_df = encode_documents(docs_df, model_file, chunk_chars)
    decoded_df = encoded_df.select(
        "doc_id", "ids", decode_ids(spark, "ids", model_file)
    )
    assert_rows(
        decoded_df, [(doc_id, ids, library.decode(ids)) for doc_id, _, ids in expected]
    )


def test_chunked_unigram_encoding_is_optimal_without_safe_split_points(spark, tmp_path):
    rng = random.Random(8)
    pieces = {
        "▁",
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(40)),
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        make_unigram_model({p: -rng.randint(8, 99) / 8 for p in sorted(pieces)})
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    rows = [
        (n, "".join(rng.choices("ab" if n % 2 else "aaabbb é", k=400)))
        for n in range(12)
    ]

    def decode_and_score(ids):
        return processor.decode(ids), sum(map(processor.get_score, ids))

    encoded_rows = encode_documents(
        make_documents_df(spark, rows), str(model_path), chunk_chars=7
    ).collect()
    assert {row.doc_id: decode_and_score(row.ids) for row in encoded_rows} == {
        doc_id: decode_and_score(processor.encode(text)) for doc_id, text in rows
    }
    with pytest.raises(ValueError, match="only BPE"):
        counting.count_tokens(make_documents_df(spark, rows), str(model_path))


def test_decodes_special_and_null_ids(spark, model_file, library):
    ids_df = spark.createDataFrame(
        [([1, 272, None, 0, 272, 2],), (None,), ([258],)], "ids array<int>"
    )
    assert_rows(
        ids_df.select(decode_ids(spark, "ids", model_file)),
        [(library.decode([272, 0, 272]),), ("",), ("�",)],
    )


def test_empty_input(spark, model_file):
    assert counting.count_tokens(make_documents_df(spark, []), model_file).isEmpty()
    assert encode_documents(make_documents_df(spark, []), model_file).isEmpty()


def test_queries_match_sentencepiece(spark, sample_source, library):
    rows = [
        (doc_id, text or "")
        for doc_id, text in read_sample_rows(
            sample_source, "documents", "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, len(text.encode()), library.encode(text)) for doc_id, text in rows
    ]
    expected_counts = [
        (doc_id, n_bytes, len(ids), len(ids) > 4096)
        for doc_id, n_bytes, ids in expected
    ]
    assert_rows(queries.document_token_counts(spark, sample_source), expected_counts)
    assert_rows(
        queries.document_pieces(spark, sample_source),
        [(doc_id, len(ids), ids, True) for doc_id, _, ids in expected],
    )
