"""Ragged arrays and hashing with NumPy, for use inside tasks.

Ragged data is one flat array with ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of consecutive items with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of items with these lengths: its item, and its place within the item."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it; the first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def batch_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of items that hold at most ``size`` elements together, or else a single item."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, last
        first = last


def flatten_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a binary array without nulls. The bytes are not copied."""
    _, offsets, data = (wide := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binaries(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each item's memory as one binary value."""
    offsets = np.asarray(bounds, np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each item as one list value."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
