"""Lexicon-based word scoring and maximal-scoring segment detection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallywatch.llm.arrays import GOLDEN_RATIO_64, run_start_mask
from tallywatch.llm.words import BYTE_MASKS, Words

STEM_BYTES = range(4, 9)
SIEVE_BITS = 22


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for sorted ``features``: whole-word hashes and word prefixes of each length in ``STEM_BYTES``.

    A word's score is the maximum over its features. Words with no known feature get the negative ``background``.
    """

    features: np.ndarray
    log_odds: np.ndarray
    background: float

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the score of each word."""
        prefixes = words.heads()
        scores = np.full(len(words.lengths), self.background)
        for features in (
            words.hashes(),
            *(prefixes & BYTE_MASKS[length] for length in STEM_BYTES),
        ):
            candidates = np.flatnonzero(self._sieve[_slots(features)])
            feature_indices = np.searchsorted(self.features[:-1], features[candidates])
            is_match = self.features[feature_indices] == features[candidates]
            np.maximum.at(
                scores, candidates[is_match], self.log_odds[feature_indices[is_match]]
            )
        return scores

    def segments(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Return the start byte, end byte and score of every maximal segment in each text."""
        scores = self.word_scores(words)
        segments_by_text = [[] for _ in words.bounds[1:]]
        text_indices = words.text_of(np.flatnonzero(scores > 0))
        for text_index in text_indices[run_start_mask(text_indices)]:
            offset, stop = words.bounds[text_index : text_index + 2]
            first_indices, last_indices, segment_scores = zip(
                *maximal_segments(scores[offset:stop])
            )
            starts, ends = words.byte_spans(
                offset + np.array(first_indices), offset + np.array(last_indices)
            )
            segments_by_text[text_index] = list(
                zip(starts.tolist(), ends.tolist(), segment_scores)
            )
        return segments_by_text

    @cached_property
    def _sieve(self) -> np.ndarray:
        bloom_filter = np.zeros(1 << SIEVE_BITS, bool)
        bloom_filter[_slots(self.features)] = True
        return bloom_filter


class _Segment(NamedTuple):
    """A segment and its prefix sums. ``lower`` indexes the nearest earlier segment with a smaller ``before``."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: Sequence[float]) -> Iterator[tuple[int, int, float]]:
    """Find the first index, last index and sum of every maximal-scoring segment in linear time.

    These are the highest-scoring segment and, recursively, those on either side of it (Ruzzo and Tompa 1999).
    """
    prefix_sums = np.cumsum(np.append(0, scores))
    positive_indices = np.flatnonzero(np.greater(scores, 0))
    segments: list[_Segment] = []
    for last, before, after in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            before = to_merge.before
            lower = to_merge.lower
        segments.append(_Segment(first, last, before, after, lower))
    return (
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    )


def _slots(features: np.ndarray) -> np.ndarray:
    return (features * GOLDEN_RATIO_64 >> 64 - SIEVE_BITS).view(np.int64)
