"""Simple-8b encoding of 32-bit ids, with escapes and independently decodable blocks.

The top four bits of each 64-bit word select how many ids are packed into the remaining 60. An all-ones slot
is an escape: its id is stored in a separate array, so one rare token does not widen every slot in the word.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallywatch.llm.arrays import lengths_to_offsets

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1024


class PackedIds(NamedTuple):
    """Encoded ids. Row ``i`` of ``offsets`` counts the ids, words and escapes before block ``i``."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
        first_block = np.searchsorted(self.offsets[:, 0], start, "right") - 1
        offsets = self.offsets[
            first_block : np.searchsorted(self.offsets[:, 0], stop) + 1
        ]
        (id_start, word_start, escape_start), (_, word_stop, escape_stop) = (
            offsets[0],
            offsets[-1],
        )
        words = self.words[word_start:word_stop]
        selectors = (words >> 60).astype(np.uint8)
        id_offsets = lengths_to_offsets(COUNTS[selectors])
        ids = np.zeros(id_offsets[-1], np.uint32)
        is_escape = np.zeros(id_offsets[-1], bool)
        for word_indices, count, width in _group_by_selector(selectors):
            group_words = words[word_indices]
            positions = id_offsets[word_indices]
            mask = (1 << width) - 1
            for slot in range(count):
                ids[slot:][positions] = values = (group_words >> slot * width) & mask
                is_escape[slot:][positions[values == mask]] = True
        ids[is_escape] = self.escapes[escape_start:escape_stop]
        unpadded = ids.reshape(-1, BLOCK_IDS)[
            np.arange(BLOCK_IDS) < np.diff(offsets[:, 0])[:, None]
        ]
        return unpadded[start - id_start : stop - id_start]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids, padding the last block with zeros."""
    padded = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_IDS))
    best_selectors = _cheapest_selectors(padded.reshape(-1, BLOCK_IDS)).ravel()
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    is_escape = np.zeros(len(padded), bool)
    for word_indices, count, width in _group_by_selector(selectors):
        group_words = words[word_indices]
        positions = starts[word_indices]
        mask = (1 << width) - 1
        for slot in range(count):
            values = np.minimum(padded[slot:][positions].astype(np.uint64), mask)
            is_escape[slot:][positions[values == mask]] = True
            group_words |= values << slot * width
        words[word_indices] = group_words
    block_bounds = np.arange(0, len(padded) + 1, BLOCK_IDS)
    escapes = np.flatnonzero(is_escape)
    offsets = (
        np.minimum(block_bounds, len(ids)),
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escapes, block_bounds),
    )
    return PackedIds(np.column_stack(offsets), words, padded[escapes])


def concatenate(parts: Sequence[PackedIds]) -> PackedIds:
    """Concatenate packed id sequences without re-encoding them."""
    offsets, words, escapes = zip(*parts)
    sizes = np.concatenate(
        [np.zeros((1, 3), np.int64), *(np.diff(part, axis=0) for part in offsets)]
    )
    return PackedIds(
        sizes.cumsum(axis=0), np.concatenate(words), np.concatenate(escapes)
    )


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and bit width for each nonzero-width selector in use."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(COUNTS)) * WIDTHS
    )
    return [
        (np.flatnonzero(selectors == s), int(COUNTS[s]), int(WIDTHS[s]))
        for s in used_selectors.tolist()
    ]


def _cheapest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Choose the selector with the fewest bits per id, including escapes, for a word starting at each position."""
    scale = int(np.lcm.reduce(COUNTS)) * len(COUNTS)
    invalid_cost = np.iinfo(np.uint16).max
    min_cost = np.full(blocks.shape, invalid_cost, np.uint16)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        needs_escape = blocks > min(max((1 << width) - 2, 0), np.iinfo(np.uint32).max)
        escape_counts = _window_sums(needs_escape.view(np.uint8), count)
        # An escape costs half a word. The selector is packed into the low bits of the cost.
        cost = (escape_counts + np.uint16(2)) * (scale // count) + selector
        if width == 0:
            cost[escape_counts > 0] = invalid_cost
        np.minimum(min_cost[:, : cost.shape[1]], cost, out=min_cost[:, : cost.shape[1]])
    return (min_cost & len(COUNTS) - 1).astype(np.uint8)


def _window_sums(flags: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return flags
    if size % 2:
        return _window_sums(flags, size - 1)[:, :-1] + flags[:, size - 1 :]
    half_sums = _window_sums(flags, size // 2)
    return half_sums[:, : -size // 2] + half_sums[:, size // 2 :]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[cursors % BLOCK_IDS > 0]
    return np.flatnonzero(is_start)
