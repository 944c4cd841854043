"""Vectorized word tokenization for batches of texts.

A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

import numpy as np
import pyarrow as pa
import xxhash

from tallywatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    expand_lengths,
    flatten_binary,
    mix64,
)

# Maps word bytes to lowercase and separator bytes to zero.
CASE_FOLD_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).isalnum() else 0 for b in range(256)
).lower()
# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
LONG_WORD_BYTES = 32


class Words:
    """The words in a binary array of texts, indexed consecutively across the batch.

    ``bounds`` holds the word offsets of each text. ``letters`` stores all words, null-terminated, at
    the byte offsets in ``starts``, so identical word sequences have identical bytes.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_binary(texts)
        normalized = np.frombuffer(
            np.insert(data, offsets[1:], 0).tobytes().translate(CASE_FOLD_TABLE),
            np.uint8,
        )
        is_word_byte = normalized != 0
        prev_is_word_byte = np.roll(is_word_byte, 1)
        word_bytes = normalized[is_word_byte | prev_is_word_byte]
        self._text_starts = offsets + np.arange(len(offsets))
        self._ends = np.flatnonzero(prev_is_word_byte & ~is_word_byte)
        self.bounds = np.searchsorted(self._ends, self._text_starts)
        self.starts = np.concatenate(([0], np.flatnonzero(word_bytes == 0) + 1))
        self.lengths = np.diff(self.starts) - 1
        self.letters = word_bytes.tobytes() + bytes(8)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def byte_spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word range within its original text."""
        text_starts = self._text_starts[self.text_of(first_indices)]
        return (
            self._ends[first_indices] - self.lengths[first_indices] - text_starts,
            self._ends[last_indices] - text_starts,
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a uint64."""
        return self._eight_bytes(self.starts[:-1], self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads())
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            chunks = self._eight_bytes(
                self.starts[pending] + offset, self.lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] + chunks)
            pending = pending[self.lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.letters[self.starts[i] : self.starts[i + 1]]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word indices, lengths and per-text offsets of sliding windows of ``size`` words.

        A text with at least one but fewer than ``size`` words produces a single window.
        """
        n_words = np.diff(self.bounds)
        n_windows = np.maximum(n_words - size + 1, n_words > 0)
        text_ids, positions = expand_lengths(n_windows)
        return (
            self.bounds[text_ids] + positions,
            np.minimum(n_words, size)[text_ids],
            lengths_to_offsets(n_windows),
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each window from :meth:`windows`, along with the per-text offsets."""
        first_indices, lengths, offsets = self.windows(size)
        hashes = np.concatenate((self.hashes(), np.zeros(size, np.uint64)))
        shingles = hashes[first_indices]
        for position in range(1, size):
            shingles = shingles * GOLDEN_RATIO_64 + hashes[position:][first_indices] * (
                lengths > position
            )
        return mix64(shingles), offsets

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.letters) - 7, "<u8", self.letters, strides=(1,)
        )
        return strided_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
