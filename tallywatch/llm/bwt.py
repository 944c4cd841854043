"""Find repeated substrings in a string collection by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffix arrays are only built within a shard. The per-shard BWTs are merged by refining their
interleave (Holt and McMillan 2014), and the pass that first distinguishes two adjacent suffixes gives
their longest common prefix, or LCP (Egidi and Manzini 2017).

Symbols are byte values plus one. Zero terminates each string, and terminators sort by position.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallywatch.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    expand_lengths,
    batch_ranges,
)

SHARD_SYMBOLS = (1 << 14) - 1
PASSES_PER_ALPHABET = 4


def find_repeated_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    copies: np.ndarray,
    length: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of repeated ``length``-byte substrings.

    ``copies`` gives the number of identical strings that each input string represents.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
    symbol_bounds = bounds + np.arange(len(bounds))
    shards = [
        (symbol_bounds[start], symbol_bounds[stop])
        for start, stop in batch_ranges(symbol_bounds, shard_symbols)
    ]
    suffix_arrays = [start + suffix_array(symbols[start:end]) for start, end in shards]
    interleave, lcp = merge_bwts(
        [symbols[positions - 1] for positions in suffix_arrays], length
    )

    positions = np.concatenate(suffix_arrays)[interleave]
    string_ids, offsets = expand_lengths(np.diff(symbol_bounds))
    interval_ids = np.cumsum(lcp < length)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, copies[string_ids[positions]])[interval_ids] > 1
    )
    is_repeated &= offsets + length <= np.diff(bounds)[string_ids]
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    return string_ids[run_starts], offsets[run_starts], offsets[run_ends - 1] + length


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard by generalized prefix doubling."""
    is_terminator = symbols == 0
    ranks = np.where(
        is_terminator,
        np.cumsum(is_terminator),
        np.count_nonzero(is_terminator) + symbols.astype(np.int64),
    )
    prefix_len = 1
    positions = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    while True:
        rank_bits = int(ranks.max()).bit_length()
        n_parts = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for part in range(1, n_parts):
            shifted_ranks = ranks[part * prefix_len :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = np.sort(keys << position_bits | positions)
        order = keys & (1 << position_bits) - 1
        is_new_rank = run_start_mask(keys >> position_bits)
        if is_new_rank.all():
            return order
        ranks[order], prefix_len = np.cumsum(is_new_rank), prefix_len * n_parts


def merge_bwts(
    bwts: Sequence[np.ndarray], depth: int, passes: int = PASSES_PER_ALPHABET
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of all ``bwts``, numbered consecutively, by their first ``depth`` symbols.

    Rows that are tied so far form a block. Each pass takes their successor suffixes in the current
    interleave and buckets them by BWT symbol, which extends the sorted prefix by one symbol. A row in
    a singleton block is in its final position, and later passes skip it.

    Rows that stay tied belong to long matches, so every ``passes`` passes the prefixes sorted so far
    become the symbols of a larger alphabet. Returns the interleave and the LCP array, whose values are
    rounded down to a pass boundary. The last pass ends exactly at ``depth``.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    successors = np.concatenate(
        [start + np.argsort(bwt, kind="stable") for start, bwt in zip(offsets, bwts)]
    )
    predecessors = _invert_permutation(successors)
    first_symbols = np.concatenate(bwts)[successors]

    interleave = np.argsort(first_symbols, kind="stable")
    is_block_start = run_start_mask(first_symbols[interleave]) | (
        first_symbols[interleave] == 0
    )
    lcp = np.where(is_block_start, 0, depth).astype(np.min_scalar_type(depth))
    positions, rows, position_bits = (
        np.arange(len(interleave)),
        interleave,
        len(interleave).bit_length(),
    )
    key_type = np.uint32 if position_bits <= 16 else np.uint64
    row_positions = _invert_permutation(interleave).astype(key_type)
    block_ids = np.maximum.accumulate(positions * is_block_start, dtype=key_type)
    next_suffix, block_keys, prefix_len, stride = (
        successors,
        block_ids << position_bits,
        1,
        1,
    )

    for step in pass_lengths(depth, passes):
        tied_indices = np.flatnonzero(
            ~(is_block_start & np.append(is_block_start[1:], True))
        )
        if not len(tied_indices):
            break
        if len(tied_indices) < len(positions) * 7 // 8:
            positions, rows, block_keys, is_block_start = (
                array[tied_indices]
                for array in (positions, rows, block_keys, is_block_start)
            )
        if step != stride:
            successors = _permutation_power(next_suffix, step)
            stride = step
            predecessors, block_keys = (
                _invert_permutation(successors),
                block_ids[positions] << position_bits,
            )
        successor_positions = (
            np.sort(block_keys | row_positions[successors[rows]]) ^ block_keys
        ).astype(np.int64)
        rows, is_split = predecessors[interleave[successor_positions]], run_start_mask(
            block_ids[successor_positions]
        )
        lcp[positions[np.flatnonzero(is_split > is_block_start)]] = prefix_len
        is_block_start, prefix_len, keys = (
            is_block_start | is_split,
            prefix_len + step,
            positions.astype(key_type),
        )
        interleave[positions], row_positions[rows], block_ids[positions] = (
            rows,
            keys,
            np.maximum.accumulate(keys * is_block_start),
        )
    return interleave, lcp


def pass_lengths(depth: int, passes: int) -> Iterator[int]:
    """Yield how many symbols each :func:`merge_bwts` pass adds to the sorted prefix, from 1 up to ``depth``."""
    prefix_len = step = 1
    while prefix_len < depth:
        if prefix_len > step * passes:
            step = prefix_len
        yield min(step, depth - prefix_len)
        prefix_len += step


def _permutation_power(permutation: np.ndarray, exponent: int) -> np.ndarray:
    if exponent == 1:
        return permutation
    half_power = _permutation_power(permutation, exponent // 2)
    return (
        permutation[half_power[half_power]] if exponent % 2 else half_power[half_power]
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
