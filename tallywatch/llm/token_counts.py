"""Exact BPE token counting with a finite-state transducer, without materializing the tokens.

A state is the suffix of the input read so far whose tokenization can still change. A transition consumes
one character and emits the number of tokens that become final. Each document chunk yields a map from
entry state to exit state and count. These maps compose, so chunks can be processed in parallel.
"""

from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at

from tallywatch.llm.chunks import (
    CHUNK_CHARS,
    explode_copies,
    collect_chunks,
    prefix_scan,
    split_documents,
)
from tallywatch.llm.pieces import load_model
from tallywatch.llm.tasks import Columns, resident, make_text_udf

MAX_TRANSITIONS = 1_000_000


def count_tokens(
    documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, using a SentencePiece BPE model.

    ``prefix_tokens`` holds, for each chunk, the token count if the text ended there. BOS and EOS tokens
    are not counted, and null or empty texts have zero tokens. Only documents longer than
    ``chunk_chars`` are shuffled. The chunk size does not affect the totals.
    """
    spark = documents.sparkSession
    definition = Path(model_file).read_bytes()
    if not load_model(definition).is_bpe:
        raise ValueError("only BPE models compile to a transducer")
    short_df, chunks_df = split_documents(documents, definition, chunk_chars)
    map_schema = "head string, count long, pending string"
    totals_schema = "prefix_tokens array<long>"
    state_map = make_text_udf(spark, _state_maps, map_schema, definition)(
        "data", "start", "stop"
    )
    maps_df = collect_chunks(
        chunks_df.withColumn("map", state_map), col("map"), "document", "copies"
    )
    long_totals = make_text_udf(spark, _scan_maps, totals_schema, definition)("values")
    short_totals = make_text_udf(spark, _count_texts, totals_schema, definition)("data")
    long_df = explode_copies(
        maps_df.select("document", "copies", long_totals.alias("totals"))
    )
    return long_df.union(short_df.select("document", short_totals)).select(
        "document.doc_id",
        "document.n_bytes",
        element_at("totals.prefix_tokens", -1).alias("n_tokens"),
        "totals.prefix_tokens",
    )


class StateMap(NamedTuple):
    """A chunk's mapping from any entry state to an exit state and token count.

    All states converge at the chunk's first character pair that occurs in no vocabulary piece. Only the
    ``head`` before that boundary depends on the entry state; the rest emits ``count`` tokens and ends in
    state ``pending``. Without such a boundary, ``head`` is the whole chunk and ``pending`` is None.
    """

    head: str
    count: int
    pending: str | None


class _State(dict):
    """Lazy transition table of one state, mapping a character to (next state, emitted token count)."""

    __slots__ = ("pending", "transducer")

    def __missing__(self, char: str) -> tuple["_State", int]:
        self[char] = transition = self.transducer.compile(self.pending, char)
        return transition


class Transducer:
    """Deterministic finite-state transducer for a BPE model.

    The full transition table would be far too large, so transitions are compiled lazily and cached.
    The cache is cleared when it exceeds ``MAX_TRANSITIONS`` entries.
    """

    def __init__(self, definition: bytes) -> None:
        self.model = load_model(definition)
        self._states: dict[str, _State] = {}
        self._n_transitions = 0
        self._token_ends = lru_cache(maxsize=1 << 18)(self._token_end_bits)

    def run(self, pending: str, text: str) -> tuple[int, str]:
        """Consume ``text`` from state ``pending`` and return the emitted token count and the exit state."""
        state, count = self._state(pending), 0
        for char in text:
            state, n_emitted = state[char]
            count += n_emitted
        return count, state.pending

    def state_map(self, chunk: str) -> StateMap:
        """Compute a chunk's state map, independently of the preceding text."""
        boundaries = (
            i
            for i in range(1, len(chunk))
            if chunk[i - 1 : i + 1] not in self.model.pairs
        )
        if (boundary := next(boundaries, None)) is None:
            return StateMap(chunk, 0, None)
        return StateMap(chunk[:boundary], *self.run("", chunk[boundary:]))

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two adjacent chunks. The operation is associative."""
        if first.pending is None:
            return second._replace(head=first.head + second.head)
        count, pending = self.run(first.pending, second.head)
        if second.pending is None:
            return StateMap(first.head, first.count + count, pending)
        return StateMap(
            first.head,
            first.count + count + self._flushed(pending) + second.count,
            second.pending,
        )

    def prefix_totals(self, maps: list[StateMap]) -> list[int]:
        """Return a document's cumulative token count at the end of each chunk."""
        prefixes = prefix_scan([StateMap("", 0, ""), *maps], self.compose)
        return [prefix.count + self._flushed(prefix.pending) for prefix in prefixes[1:]]

    def compile(self, pending: str, char: str) -> tuple[_State, int]:
        """Compile the transition from state ``pending`` on ``char``.

        The next character's token must start either at the end of the text or at a suffix that is a
        prefix of a vocabulary piece. A token boundary is final if the tokenizations up to all of these
        positions share it.
        """
        self._n_transitions += 1
        if self._n_transitions > MAX_TRANSITIONS:
            for state in self._states.values():
                state.clear()
            self._states, self._n_transitions = {}, 0
        text = pending + char
        shared_ends = self._token_ends(text)
        for start in range(max(len(text) - self.model.longest, 0), len(text)):
            if text[start:] in self.model.prefixes:
                shared_ends &= self._token_ends(text[:start])
        finalized_length = shared_ends.bit_length() - 1
        return self._state(text[finalized_length:]), self._flushed(
            text[:finalized_length]
        )

    def _state(self, pending: str) -> _State:
        if pending not in self._states:
            state = self._states[pending] = _State()
            state.pending, state.transducer = pending, self
        return self._states[pending]

    def _flushed(self, pending: str) -> int:
        if all(char in self.model.ids for char in pending):
            return self._token_ends(pending).bit_count() - 1
        return len(self.model.ids_of(self.model.merged(pending)))

    def _token_end_bits(self, text: str) -> int:
        return sum(
            1 << end for end in accumulate(map(len, self.model.merged(text)), initial=0)
        )


_get_transducer = partial(resident, __name__, Transducer)


def _count_texts(texts: pa.Array, definition: bytes) -> Columns:
    transducer = _get_transducer(definition)
    maps = (
        transducer.state_map(transducer.model.normalize(data))
        for data in texts.to_pylist()
    )
    return [[transducer.prefix_totals([state_map]) for state_map in maps]]


def _state_maps(
    chunks: pa.Array, starts: pa.Array, stops: pa.Array, definition: bytes
) -> Columns:
    transducer = _get_transducer(definition)
    spans = zip(chunks.to_pylist(), starts.to_pylist(), stops.to_pylist())
    return list(
        zip(
            *(
                transducer.state_map(data.decode()[start:stop])
                for data, start, stop in spans
            )
        )
    )


def _scan_maps(maps: pa.Array, definition: bytes) -> Columns:
    transducer = _get_transducer(definition)
    return [
        [
            transducer.prefix_totals([StateMap(**fields) for fields in row.as_py()])
            for row in maps
        ]
    ]
