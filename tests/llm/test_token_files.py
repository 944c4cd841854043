import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallywatch.llm import queries, simple8b
from tallywatch.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

EDGE_VALUES = st.integers(0, 32).flatmap(
    lambda bits: st.integers(max(0, (1 << bits) - 3), (1 << bits) - 1)
)
RUNS = st.lists(
    st.tuples(EDGE_VALUES, st.sampled_from([1, 1, 2, 7, 121, 700])), max_size=30
)


@settings(deadline=None, database=None)
@given(RUNS, RUNS, st.data())
def test_simple8b_round_trips_any_range_of_ids(left_runs, right_runs, data):
    parts = [
        np.array([value for value, count in runs for _ in range(count)], np.uint32)
        for runs in (left_runs, right_runs)
    ]
    ids = np.concatenate(parts)
    packed = simple8b.concatenate([simple8b.pack(part) for part in parts])
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert packed.unpack(0, len(ids)).tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


def test_outlier_id_is_escaped_without_increasing_bit_width():
    packed = simple8b.pack(np.array([2, 1, 40_000] + [1] * 27))
    assert packed.escapes.tolist() == [40_000]
    assert f"{packed.words[0]:064b}" == "0011" + "01" * 27 + "11" + "01" + "10"


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_round_trip_as_one_ordered_stream(spark, target, name, by_word):
    rows = make_edge_case_rows(generate_text(1, 40), "the end " * 280_000)
    tokenizer_path = queries.tokenizer_file(name)
    write_token_files(
        make_documents_df(spark, rows),
        target,
        tokenizer_path,
        end_id=7,
        by_word=by_word,
        file_ids=100,
    )
    stream = sorted(
        read_token_files(spark, target).collect(), key=lambda row: row.start
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    assert_rows([(row.doc_id, row.ids) for row in stream], expected)
    assert [row.doc_id for row in stream] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stream] == [
        0,
        *np.cumsum([row.n_tokens for row in stream[:-1]]),
    ]


def test_reading_truncated_file_raises(spark, target):
    write_token_files(
        make_documents_df(spark, [(1, "text")]),
        target,
        queries.tokenizer_file(queries.WORD_TOKENIZER),
        1,
    )
    [token_file] = Path(target).glob("*.s8b")
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, target).collect()


def test_empty_input_produces_empty_stream(spark, target):
    write_token_files(
        make_documents_df(spark, []),
        target,
        queries.tokenizer_file(queries.WORD_TOKENIZER),
        1,
    )
    assert read_token_files(spark, target).isEmpty()


def test_query_matches_reference_tokenizer(spark, sample_source):
    encode = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER)).encode
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_source, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.packed_token_stream(spark, sample_source), expected)
