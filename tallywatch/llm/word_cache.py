"""Word-level token cache for tokenizers that encode each word independently of its context."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tallywatch.llm.arrays import flatten_binary

MAX_CACHED_WORD_BYTES = 128


class WordCache:
    """Bounded cache for ``encode``, which maps each word in a batch to its token ids as packed uint32 bytes."""

    def __init__(
        self, encode: Callable[[list[bytes]], Iterable[bytes]], capacity: int
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and their per-word offsets."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._known.get, unique_words))
        miss_indices = [i for i, ids in enumerate(token_ids) if ids is None]
        self._make_room(len(miss_indices))
        for i, ids in zip(
            miss_indices,
            self._encode([unique_words[i] for i in miss_indices]),
            strict=True,
        ):
            token_ids[i] = ids
            if len(unique_words[i]) <= MAX_CACHED_WORD_BYTES:
                self._known[unique_words[i]] = ids
        data, byte_offsets = flatten_binary(
            pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.uint32), byte_offsets // 4

    def _make_room(self, num_new_entries: int) -> None:
        """Evict the newest entries when the cache is full, since frequent words tend to be cached early."""
        if len(self._known) + num_new_entries > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
