import hashlib
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import anchors, bwt, queries
from tallywatch.llm.arrays import lengths_to_offsets
from tallywatch.llm.repeats import find_repeats, remove_repeats
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9])
STRINGS = st.lists(st.lists(FRAGMENTS, max_size=12).map(b"".join), min_size=1)


def brute_force_spans(texts, min_bytes):
    counts = Counter(
        text[n : n + min_bytes]
        for text in texts
        for n in range(len(text) - min_bytes + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for n in range(len(text) - min_bytes + 1):
            if counts[text[n : n + min_bytes]] > 1:
                repeat_mask[n : n + min_bytes] = b"x" * min_bytes
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def brute_force(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, spans in zip(
        rows, texts, brute_force_spans(texts, min_bytes)
    ):
        gaps = pairwise([(0, 0), *spans, (len(text), 0)])
        yield doc_id, len(text), spans, b"".join(
            text[end:start] for (_, end), (start, _) in gaps
        )


@settings(deadline=None, database=None)
@given(
    st.lists(STRINGS, min_size=1, max_size=4),
    st.integers(1, 40),
    st.sampled_from([1, 4, 40]),
)
def test_merge_bwts_sorts_suffixes_and_returns_common_prefix_lengths(
    shards, depth, passes
):
    transforms, prefixes = [], []
    for strings in shards:
        symbols = np.array(
            [symbol for text in strings for symbol in (*(b + 1 for b in text), 0)],
            np.uint16,
        )
        shard_prefixes = [
            text[n : n + depth] for text in strings for n in range(len(text) + 1)
        ]
        suffix_array = bwt.suffix_array(symbols)
        transforms.append(symbols[suffix_array - 1])
        prefixes += [shard_prefixes[position] for position in suffix_array]
    interleave, lcp = bwt.merge_bwts(transforms, depth, passes)
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    exact_lcp = np.array([0, *(len(commonprefix(pair)) for pair in pairwise(merged))])
    pass_ends = np.cumsum([0, 1, *bwt.pass_lengths(depth, passes)])
    assert (
        lcp.tolist()
        == pass_ends[np.searchsorted(pass_ends, exact_lcp, "right") - 1].tolist()
    )


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(1, 12), st.integers(0, 12))
def test_duplicate_windows_share_an_anchor_with_multiple_occurrences(
    texts, anchor_bytes, extra_bytes
):
    window, anchored_windows, anchor_counts = anchor_bytes + extra_bytes, [], Counter()
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    for block in anchors.find_anchored_spans(data, offsets, window, anchor_bytes):
        for text_index, start, length, anchor, count in zip(*block):
            anchored_windows += [
                (texts[text_index][n : n + window], anchor)
                for n in range(start, start + length - window + 1)
            ]
            anchor_counts[anchor] += count
    window_counts = Counter(
        text[n : n + window] for text in texts for n in range(len(text) - window + 1)
    )
    assert Counter(content for content, _ in anchored_windows) == window_counts and len(
        set(anchored_windows)
    ) == len(window_counts)
    assert all(
        anchor_counts[anchor] > 1
        for content, anchor in anchored_windows
        if window_counts[content] > 1
    )


@pytest.mark.parametrize("crowded_bytes", [1 << 20, 600])
def test_edge_cases_match_brute_force_with_or_without_anchor_repartitioning(
    spark, crowded_bytes
):
    passage = "".join(hashlib.sha256(bytes([n])).hexdigest() for n in range(4))
    below_threshold = [
        f"{generate_text(n, 40)}{chr(33 + n)}{passage[:199]}{chr(33 + n)}{generate_text(50 + n, 40)}"
        for n in range(12)
    ]
    at_threshold = [
        f"{delimiter}{passage[::-1][:200]}{delimiter}" for delimiter in "<>"
    ]
    long_text = f"{generate_text(20, 30_000)} {generate_text(21, 60)} {generate_text(22, 9)} {generate_text(21, 60)}"
    rows = make_edge_case_rows(
        generate_text(23, 80),
        long_text,
        *below_threshold,
        *at_threshold,
        "z" * 200,
        "y" * 201,
    )
    result_df = find_repeats(
        make_documents_df(spark, rows), crowded_bytes=crowded_bytes
    )
    assert_rows(result_df, brute_force(rows, 200))


def test_remove_repeats_keeps_utf8_valid_and_drops_emptied_documents(spark):
    shared_text = "0123456789"
    rows = [
        (1, f"aé{shared_text}éa"),
        (2, f"bũ{shared_text}èb"),
        (3, "copied text"),
        (4, "copied text"),
        (5, None),
        (6, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    clean_df = remove_repeats(docs_df, min_bytes=10)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [(1, "aa"), (2, "bb"), (5, None), (6, "")]
    )


def test_empty_input(spark):
    assert find_repeats(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_source):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(clean_text),
            len(spans),
            hashlib.sha256(clean_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, clean_text in brute_force(
            read_sample_rows(sample_source, "documents", "doc_id", "text"), 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_source), expected)
