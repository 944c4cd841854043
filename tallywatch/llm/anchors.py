"""Split texts into spans by minimizer, so that identical byte windows always get the same anchor.

A window's anchor is its minimizer: the substring of a shorter, fixed length with the smallest hash.
Adjacent windows usually share an anchor, and a span is the byte range covered by such a run of windows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tallywatch.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64

BLOCK_WINDOWS = 1 << 15
POSITION_MASK = np.uint64((1 << 20) - 1)


class AnchoredSpans(NamedTuple):
    """Span locations and anchors. ``sightings`` counts the anchor positions selected by a span's windows."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def find_anchored_spans(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[AnchoredSpans]:
    """Yield spans that cover each window exactly once. A repeated window's anchor is counted at least twice."""
    n_candidates = window - anchor_bytes + 1
    split_points = np.union1d(bounds, bounds - window + 1)
    for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        block = data[block_start : block_start + BLOCK_WINDOWS + window - 1].astype(
            np.uint64
        )
        hashes = mix64(_sliding_reduce(_combine_hashes, block, anchor_bytes))
        packed_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            lambda left, right, _: np.minimum(left, right), packed_keys, n_candidates
        )

        is_run_start = run_start_mask(minimizers)
        is_run_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [block_start, block_start + len(minimizers)]
                    )
                )
            ]
            - block_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        anchors = hashes.view(np.int64)[minimizers[run_starts] & POSITION_MASK]
        global_starts = block_start + run_starts
        text_ids = np.searchsorted(bounds, global_starts, "right") - 1
        in_one_text = global_starts + window <= bounds[text_ids + 1]

        # In periodic text the same anchor recurs every few bytes, so merge those runs.
        first_runs = np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(text_ids)
            | run_start_mask(in_one_text)
            | run_start_mask(run_starts // n_candidates)
        )
        lengths = np.diff(run_starts[first_runs], append=len(minimizers)) + window - 1
        anchor_counts = np.diff(first_runs, append=len(run_starts))
        is_valid = in_one_text[first_runs]
        first_runs = first_runs[is_valid]
        offsets = global_starts[first_runs] - bounds[text_ids[first_runs]]
        yield AnchoredSpans(
            text_ids[first_runs],
            offsets,
            lengths[is_valid],
            anchors[first_runs],
            anchor_counts[is_valid],
        )


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(pow(int(GOLDEN_RATIO_64), reach, 1 << 64)) + right


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    values: np.ndarray,
    size: int,
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by doubling. The halves of the last step may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:], width)
        width = width + step
    return values
