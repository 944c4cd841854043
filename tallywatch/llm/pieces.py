"""SentencePiece model vocabulary and segmentation rules."""

import heapq
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from tallywatch.llm.arrays import GOLDEN_RATIO_64

SPACE = "▁"
# Field numbers and enum values from the model file's protobuf schema.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNKNOWN_PENALTY = 10
PAIR_TABLE_BITS = 22


class PieceModel:
    """A BPE or unigram model with byte fallback and without user-defined pieces."""

    def __init__(self, definition: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=definition)
        fields = _parse_proto_fields(definition)
        self.kinds = [_parse_type(piece) for piece in fields[PIECES_FIELD]]
        model_type = _parse_type(b"".join(fields[TRAINER_FIELD]))
        if model_type not in (UNIGRAM, BPE) or not {BYTE} <= set(self.kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "expected a BPE or unigram model with byte fallback and no user-defined pieces"
            )
        self.is_bpe = model_type == BPE
        self.pieces = self._processor.id_to_piece(list(range(len(self.kinds))))
        self.ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }
        self.scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.ids))
        self.prefixes = {
            piece[:length] for piece in self.ids for length in range(1, len(piece))
        }
        self.pairs = {
            left + right for piece in self.ids for left, right in pairwise(piece)
        }
        self._byte_ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._may_join = np.zeros(1 << PAIR_TABLE_BITS, bool)
        self._may_join[_pair_slots(code_points("".join(self.pairs)))[::2]] = True

    def normalize(self, data: bytes) -> str:
        """Decode UTF-8 bytes and apply the model's text normalization."""
        return self._processor.normalize(data.decode(errors="replace"))

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Out-of-vocabulary characters fall back to one id per byte."""
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def seams(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries: positions no piece can span, including both ends."""
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[_pair_slots(codes)]
        return is_boundary

    def merged(self, text: str) -> list[str]:
        """Apply standard BPE: merge the best-scoring adjacent pair, leftmost on ties, until no merge applies."""
        symbols, scores = [*text, ""], self.scores
        prev_starts = list(range(-1, len(text)))
        heap = [
            (-scores[pair], i, pair)
            for i in range(len(text) - 1)
            if (pair := text[i : i + 2]) in scores
        ]
        heapq.heapify(heap)
        while heap:
            _, start, piece = heapq.heappop(heap)
            middle = start + len(symbols[start])
            end = start + len(piece)
            if not symbols[middle] or symbols[start] + symbols[middle] != piece:
                continue
            symbols[start], symbols[middle], prev_starts[end] = piece, "", start
            if start and (pair := text[prev_starts[start] : end]) in scores:
                heapq.heappush(heap, (-scores[pair], prev_starts[start], pair))
            if symbols[end] and (pair := piece + symbols[end]) in scores:
                heapq.heappush(heap, (-scores[pair], start, pair))
        return [symbol for symbol in symbols if symbol]


load_model = lru_cache(maxsize=2)(PieceModel)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    pairs = codes[:-1].astype(np.uint64) << 21 | codes[1:]
    return (pairs * GOLDEN_RATIO_64 >> 64 - PAIR_TABLE_BITS).view(np.int64)


def _parse_type(message: bytes) -> int:
    return (_parse_proto_fields(message)[TYPE_FIELD] or [1])[-1]


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse protobuf values by field number, since SentencePiece does not expose model or piece types."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 in (1, 5):
            position += 8 if tag & 7 == 1 else 4
            continue
        value, position = _read_varint(message, position)
        if tag & 7 == 2:
            value, position = message[position : position + value], position + value
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    if message[position] < 0x80:
        return message[position], position + 1
    high_bits, end = _read_varint(message, position + 1)
    return high_bits << 7 | message[position] & 0x7F, end
