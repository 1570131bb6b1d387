"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, so both steps process them in bulk, and the running time
depends on the capacity but not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """The ordered item ``sizes`` in a bin, and the number of ``bins`` packed that way."""

    sizes: tuple[int, ...]
    bins: int


def pack_sizes(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly ``counts[size]`` items of each size."""
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bin patterns that belong to some optimal packing, and the remaining item counts.

    Among the sets that can share a bin with an item, one dominates another if the other can be
    partitioned into subsets that each fit in place of one of its items (Martello and Toth, 1990).
    A set that dominates all others is fixed permanently. Removing items only removes alternatives,
    so the set is reused until its items run out. Passes repeat until no more bins can be fixed.
    """
    remaining, fixed_patterns, changed = +Counter(counts), [], True
    while changed:
        changed = False
        for size in sorted(remaining, reverse=True):
            while (
                size in remaining
                and (dominant_set := _find_dominant_set(size, remaining, capacity))
                is not None
            ):
                required = Counter((size, *dominant_set))
                num_bins = min(
                    remaining[item_size] // count
                    for item_size, count in required.items()
                )
                remaining -= {
                    item_size: count * num_bins for item_size, count in required.items()
                }
                fixed_patterns.append(BinPattern((size, *dominant_set), num_bins))
                changed = True
    return fixed_patterns, remaining


def _find_dominant_set(
    size: int, counts: Counter, capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant set of at most two items to pack with an item of ``size``, or None."""
    residual = capacity - size
    if counts[residual] > (residual == size):
        return (residual,)
    # Three items per size are enough to determine which triples fit.
    candidates = sorted(
        item_size
        for item_size in counts
        if item_size <= residual
        for _ in range(min(counts[item_size] - (item_size == size), 3))
    )
    if len(candidates) < 2 or candidates[0] + candidates[1] > residual:
        return tuple(candidates[-1:])
    if len(candidates) > 2 and sum(candidates[:3]) <= residual:
        return None

    largest = candidates[-1]
    best_pairs = [
        (candidates[larger_index], smaller)
        for index, smaller in enumerate(candidates)
        if (larger_index := bisect_right(candidates, residual - smaller) - 1) > index
    ]
    competing_pairs = [pair for pair in best_pairs if sum(pair) > largest]
    if not competing_pairs:
        return (largest,)
    # The last pair has the largest second item; it dominates if its first item is also the largest.
    return competing_pairs[-1] if competing_pairs[-1][0] == largest else None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    # Groups of identical bins, by ascending residual capacity. Start with one empty bin per item.
    groups = [(capacity, BinPattern((), sum(counts.values())))]
    for size in sorted(counts, reverse=True):
        remaining = counts[size]
        while remaining:
            residual, (sizes, num_bins) = groups.pop(bisect_left(groups, (size,)))
            # The chosen bin remains the best fit for this size until no more items fit.
            items_per_bin = min(residual // size, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                groups,
                (
                    residual - items_per_bin * size,
                    BinPattern(sizes + (size,) * items_per_bin, num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(groups, (residual, BinPattern(sizes, num_bins - num_filled)))
            remaining -= items_per_bin * num_filled
    return [pattern for _, pattern in groups if pattern.sizes]
