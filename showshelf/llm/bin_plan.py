"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, so the input is one count per length, and a solution is
a list of patterns with the number of bins that use each. The size of both depends only on the
capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """The item ``lengths`` in a bin, and the number of ``copies`` of that bin."""

    lengths: tuple[int, ...]
    copies: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply the dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins that belong to some optimal packing, and the counts of the remaining items.

    This is the reduction of Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem" (1990). A set of up to three items is fixed if every other way to complete a
    bin containing one of them can be partitioned into parts no longer than the set's other items.
    Removing items only removes alternatives, so a dominant set is reused until its items run out.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed_bins: list[BinPattern] = []
    previous_size = -1
    while previous_size < len(fixed_bins):
        previous_size = len(fixed_bins)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while histogram[length] and (
                items := _find_dominant_set(histogram, length, capacity)
            ):
                item_counts = Counter(items)
                copies = int(
                    min(histogram[item] // count for item, count in item_counts.items())
                )
                histogram[list(item_counts)] -= copies * np.array(
                    list(item_counts.values())
                )
                fixed_bins.append(BinPattern(items, copies))
    return fixed_bins, {
        length: int(histogram[length]) for length in np.flatnonzero(histogram).tolist()
    }


def _find_dominant_set(
    histogram: np.ndarray, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return the dominant set containing an item of ``length``, or None if none is found."""
    free_space = capacity - length
    lengths = np.arange(free_space + 1)
    # Cap at four items per length; more would not affect any of the checks below.
    candidates = np.repeat(
        lengths, np.minimum(histogram[: free_space + 1] - (lengths == length), 4)
    )
    if not len(candidates):
        return (length,)
    longest = int(candidates[-1])
    if longest == free_space:
        return (length, longest)
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    third_item = candidates[:-1][candidates[:-1] <= free_space - longest][-1:].tolist()
    alternatives = candidates[candidates > max(third_item, default=0)]
    return (
        (length, longest, *third_item)
        if _best_pair_sum(alternatives, free_space) <= longest
        else None
    )


def _best_pair_sum(items: np.ndarray, limit: int) -> int:
    """Return the largest pair sum up to ``limit``, or 0. ``items`` must be sorted ascending."""
    pair_indices = np.searchsorted(items, limit - items, side="right") - 1
    has_pair = pair_indices > np.arange(len(items))
    return int((items[has_pair] + items[pair_indices[has_pair]]).max(initial=0))


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Put each item, longest first, into the fullest bin that has room for it.

    A bin that receives an item remains the best fit for the next item of that length, so identical
    bins are filled in bulk, each with as many items as fit.
    """
    bins_by_free_space: list[tuple[int, BinPattern]] = []

    def add_bins(free_space: int, lengths: tuple[int, ...], copies: int) -> None:
        if copies:
            insort(bins_by_free_space, (free_space, BinPattern(lengths, copies)))

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins_by_free_space, (length,))
            if best_index < len(bins_by_free_space):
                free_space, (contents, copies) = bins_by_free_space.pop(best_index)
            else:
                free_space, contents, copies = capacity, (), remaining
            per_bin = min(free_space // length, remaining)
            n_filled = min(copies, remaining // per_bin)
            add_bins(
                free_space - per_bin * length, contents + (length,) * per_bin, n_filled
            )
            if contents:
                add_bins(free_space, contents, copies - n_filled)
            remaining -= n_filled * per_bin
    return [pattern for _, pattern in bins_by_free_space]
