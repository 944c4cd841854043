"""DartMinHash (Christiani 2020): MinHash signatures of weighted sets, at a cost independent of the weights.

Each element has its own weight-rank plane of points (darts), drawn from a Poisson process that is
seeded by hash and so identical across sets. A dart hits a set if it lies below the element's weight.
Each dart maps to one signature coordinate, which keeps its minimum-rank hit, so two signatures agree
on a coordinate with a probability equal to the weighted Jaccard similarity of their sets.
"""

from collections.abc import Iterator
from itertools import count
from math import e, factorial, log

import numpy as np

from tallywatch.llm.arrays import GOLDEN_RATIO_64, run_start_mask, expand_lengths, mix64

# The cumulative Poisson distribution with mean 1, scaled to 32 bits.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / e / factorial(n) for n in range(12)]) * 2**32
).astype(np.uint32)
SETS_PER_BATCH = 48
ELEMENTS_PER_BATCH = 1 << 16


def minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` 64-bit MinHash values per set of hashed elements. Empty sets share one signature."""
    ranks = np.empty((len(bounds) - 1, n_hashes))
    for start in range(0, len(ranks), SETS_PER_BATCH):
        batch_bounds = bounds[start : start + SETS_PER_BATCH + 1]
        batch_slice = slice(batch_bounds[0], batch_bounds[-1])
        ranks[start : start + SETS_PER_BATCH] = _min_rank_darts(
            elements[batch_slice], weights[batch_slice], np.diff(batch_bounds), n_hashes
        )
    return mix64(ranks.view(np.uint64))


def bag_signatures(items: np.ndarray, bounds: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute :func:`minhash_signatures` for bags (multisets) of hashed items, weighted by occurrence count."""
    items, run_starts = sort_bags(items, bounds)
    return minhash_signatures(
        items[run_starts],
        np.diff(run_starts, append=len(items)),
        np.searchsorted(run_starts, bounds),
        n_hashes,
    )


def sort_bags(items: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the items sorted within each bag, and the start index of each run of equal items."""
    items = np.concatenate([np.sort(bag) for bag in np.split(items, bounds[1:-1])])
    is_run_start = run_start_mask(items)
    is_run_start[bounds[bounds < len(items)]] = True
    return items, np.flatnonzero(is_run_start)


def _min_rank_darts(
    elements: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return the minimum dart rank per set and signature coordinate.

    The initial dart count fills a signature about 90% of the time; incomplete sets are retried with more.
    """
    set_ids, _ = expand_lengths(lengths)
    total_weights = np.bincount(set_ids, weights, len(lengths))
    ranks = np.full(len(lengths) * n_hashes, np.inf)
    is_incomplete = total_weights > 0
    n_darts = n_hashes * (log(n_hashes) + 2.3)
    while is_incomplete.any():
        remaining = np.flatnonzero(is_incomplete[set_ids])
        for batch in np.array_split(
            remaining, len(remaining) // ELEMENTS_PER_BATCH + 1
        ):
            offsets = set_ids[batch] * n_hashes
            for element_indices, dart_hashes, dart_ranks in _generate_darts(
                elements[batch], weights[batch], n_darts / total_weights[set_ids[batch]]
            ):
                np.minimum.at(
                    ranks,
                    offsets[element_indices]
                    + (dart_hashes.astype(np.int64) * n_hashes >> 32),
                    dart_ranks,
                )
        is_incomplete &= np.isinf(ranks).reshape(-1, n_hashes).any(axis=1)
        n_darts *= 2
    return ranks.reshape(-1, n_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element index, 32-bit hash and rank of all darts below each element's weight and rank limit.

    Regions double in size along both axes. Each is a grid of cells with one expected dart per cell, shaped
    so that few cells intersect a query rectangle, whether wide or tall. Only those cells are visited.
    """
    for weight_level in count():
        min_weight = 2.0**weight_level - 1
        if not len(active := np.flatnonzero(weights > min_weight)):
            return
        for rank_level in count():
            min_rank = 2.0**rank_level - 1
            if not len(active := active[rank_limits[active] > min_rank]):
                break
            width = 2.0 ** (weight_level - rank_level)
            height = 2.0 ** (rank_level - weight_level)
            x_limits = np.minimum(
                (weights[active] - min_weight) / width, 2.0**rank_level
            )
            y_limits = np.minimum(
                (rank_limits[active] - min_rank) / height, 2.0**weight_level
            )
            region_hashes = mix64(
                elements[active] + np.uint64(weight_level << 32 | rank_level)
            )

            row_elements, rows = expand_lengths(np.ceil(y_limits).astype(np.int64))
            cell_rows, columns = expand_lengths(
                np.ceil(x_limits).astype(np.int64)[row_elements]
            )
            cell_hashes = mix64(
                (region_hashes[row_elements] + rows.view(np.uint64) * GOLDEN_RATIO_64)[
                    cell_rows
                ]
                + columns.view(np.uint64)
            )
            dart_cells, dart_indices = expand_lengths(
                _sample_poisson(cell_hashes.astype(np.uint32))
            )
            dart_hashes = mix64(cell_hashes[dart_cells] + dart_indices.view(np.uint64))
            dart_rows = cell_rows[dart_cells]

            dart_elements = row_elements[dart_rows]
            secondary_hashes = mix64(dart_hashes)
            x = columns[dart_cells] + _hash_to_unit_interval(secondary_hashes, 32)
            y = rows[dart_rows] + _hash_to_unit_interval(dart_hashes, 53)
            hits = np.flatnonzero(
                (x < x_limits[dart_elements]) & (y < y_limits[dart_elements])
            )
            yield active[dart_elements[hits]], secondary_hashes[hits].astype(
                np.uint32
            ), min_rank + y[hits] * height


def _sample_poisson(draws: np.ndarray) -> np.ndarray:
    return sum(
        (draws >= threshold).view(np.uint8) for threshold in POISSON_CDF_THRESHOLDS
    )


def _hash_to_unit_interval(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> 64 - bits).view(np.int64) * 2.0**-bits
