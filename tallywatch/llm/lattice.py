"""Viterbi tokenization in max-plus algebra, so that chunks of a text can be processed independently.

A unigram model encodes a text as the path with the highest sum of piece scores. A BPE model also
assigns a score of negative infinity to any two adjacent pieces that BPE would not produce from their
concatenation. This leaves exactly one valid path, which is the BPE encoding.

The state at a boundary is the span of the piece that covers the preceding character. At a seam (a
position that no piece crosses), the only state is the empty span.
"""

from array import array
from functools import lru_cache
from math import inf

import numpy as np

from tallywatch.llm.arrays import binaries, lengths_to_offsets
from tallywatch.llm.chunks import prefix_scan
from tallywatch.llm.pieces import code_points, load_model
from tallywatch.llm.word_cache import WordCache

CACHED_WORDS = 400_000

Span = tuple[int, int]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the max-plus matrix product, where max replaces addition and addition replaces multiplication."""
    return (left[:, :, None] + right[None]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every chunk boundary of a document, including both ends."""
    prefixes = prefix_scan(matrices[:-1], max_plus)
    states = [0]
    for prefix, matrix in zip(reversed(prefixes), reversed(matrices)):
        states.append(int(np.argmax(prefix[0] + matrix[:, states[-1]])))
    return [0, *reversed(states)]


class Lattice:
    """Encodes normalized texts, either whole or as ``start`` to ``stop`` chunks with surrounding context."""

    def __init__(self, model_bytes: bytes) -> None:
        self.model = load_model(model_bytes)
        self._words = WordCache(lambda words: map(self._word_ids, words), CACHED_WORDS)
        self._may_follow = lru_cache(maxsize=1 << 18)(self._is_allowed)
        # A long run of one character has no seam and is expensive, but its identical chunks can be cached.
        self.transfer_matrix = lru_cache(maxsize=16)(self._transfer_matrix)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for whole texts. Each distinct word between seams is encoded once."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_seam = self.model.seams(code_points(joined))
        is_seam[text_offsets] = True
        seams = np.flatnonzero(is_seam)
        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        character_starts = np.flatnonzero(data >> 6 != 0b10)
        ids, token_offsets = self._words.ids(binaries(data, character_starts[seams]))
        return ids, token_offsets[np.searchsorted(seams, text_offsets)]

    def backtrace(
        self, text: str, start: int, stop: int, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the ids of the pieces that start in a chunk, given its entry and exit states."""
        seams, entries, exits = self._boundaries(text, start, stop)
        entry, (last_start, last_end) = entries[entry_state], exits[exit_state]
        last_ids = self.model.ids_of([text[last_start:last_end]])
        if not seams:
            return np.array(self._path(text, entry, last_start) + last_ids, np.int32)
        head_ids = self._path(text, entry, seams[0])
        tail_ids = self._path(text, (seams[-1], seams[-1]), last_start)
        middle_ids, _ = self.encode([text[seams[0] : seams[-1]]])
        return np.concatenate(
            [
                np.asarray(ids, np.int32)
                for ids in (head_ids, middle_ids, tail_ids + last_ids)
            ]
        )

    def _transfer_matrix(self, text: str, start: int, stop: int) -> np.ndarray:
        """Compute a chunk's best score from each entry state to each exit state.

        The text between the first and last seam adds the same constant to every score, so it is skipped.
        """
        seams, entries, exits = self._boundaries(text, start, stop)
        if not seams:
            return np.array(
                [self._exit_scores(text, entry, stop, exits) for entry in entries]
            )
        head_scores = [
            self._forward(text, entry, seams[0])[0][seams[0]] for entry in entries
        ]
        return np.add.outer(
            head_scores, self._exit_scores(text, (seams[-1], seams[-1]), stop, exits)
        )

    def _boundaries(
        self, text: str, start: int, stop: int
    ) -> tuple[list[int], list[Span], list[Span]]:
        """Return a chunk's first and last seam, if any, and its entry and exit states."""
        is_seam = self.model.seams(code_points(text))
        max_piece_length = self.model.longest

        def get_states(boundary: int) -> list[Span]:
            if is_seam[boundary]:
                return [(boundary, boundary)]
            return [
                (begin, end)
                for begin in range(max(boundary - max_piece_length, 0), boundary)
                for end in range(boundary, min(begin + max_piece_length, len(text)) + 1)
                if end == begin + 1 or text[begin:end] in self.model.ids
            ]

        seams = start + np.flatnonzero(is_seam[start : stop + 1])
        return (
            [*seams[:1].tolist(), *seams[-1:].tolist()],
            get_states(start),
            get_states(stop),
        )

    def _exit_scores(
        self, text: str, entry: Span, stop: int, exits: list[Span]
    ) -> list[float]:
        best_scores, last_pieces = self._forward(text, entry, stop)

        def score_exit(begin: int, piece: str) -> float:
            if not piece:
                return best_scores[begin]
            if last_pieces[begin] is None or not self._may_follow(
                last_pieces[begin], piece
            ):
                return -inf
            return best_scores[begin] + self.model.scores.get(
                piece, self.model.unknown_score
            )

        return [score_exit(begin, text[begin:end]) for begin, end in exits]

    def _forward(
        self, text: str, entry: Span, stop: int
    ) -> tuple[list[float], list[str | None]]:
        """Run the Viterbi forward pass from ``entry`` to ``stop``, returning each position's best score and last piece."""
        get_score = self.model.scores.get
        prefixes = self.model.prefixes
        may_follow = self._may_follow
        best_scores = [-inf] * (stop + 1)
        last_pieces = [None] * (stop + 1)
        best_scores[entry[1]], last_pieces[entry[1]] = 0.0, text[entry[0] : entry[1]]
        for begin in range(entry[1], stop):
            prev_piece = last_pieces[begin]
            prev_score = best_scores[begin]
            fallback = self.model.unknown_score
            if prev_piece is None:
                continue
            for end in range(begin + 1, stop + 1):
                piece = text[begin:end]
                score = prev_score + get_score(piece, fallback)
                fallback = -inf
                if score > best_scores[end] and may_follow(prev_piece, piece):
                    best_scores[end], last_pieces[end] = score, piece
                if piece not in prefixes:
                    break
        return best_scores, last_pieces

    def _path(self, text: str, entry: Span, stop: int) -> list[int]:
        (_, last_pieces), pieces = self._forward(text, entry, stop), []
        while stop > entry[1]:
            pieces.append(last_pieces[stop])
            stop -= len(last_pieces[stop])
        return self.model.ids_of(pieces[::-1])

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        return array("I", self._path(text, (0, 0), len(text))).tobytes()

    def _is_allowed(self, prev_piece: str, piece: str) -> bool:
        return not self.model.is_bpe or self.model.merged(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )
