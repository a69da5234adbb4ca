"""Bin packing for one batch of lengths (Korf 2002, A new algorithm for optimal bin packing).

Best-fit decreasing gives the initial solution. A branch-and-bound search then fills one bin at a
time, starting with the largest remaining item and trying only undominated completions. A branch is
pruned once it wastes too much space to save a bin. Sets of lengths are stored as bitmasks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(residuals, (length, 0))
        if position < len(residuals):
            residual, bin_index = residuals.pop(position)
        else:
            residual, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        insort(residuals, (residual - length, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space left by large items."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    residual = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        (counts[capacity - residual] - counts[residual]) * residual
    ).max()
    return -(-(sum(lengths) + int(min_waste)) // capacity)


class _SearchState:
    """Branch-and-bound state: the unpacked items and the remaining step budget."""

    def __init__(self, lengths: list[int], capacity: int, steps: float):
        self.capacity, self.steps = capacity, steps
        self.stock = Counter(lengths)
        self.present = sum(1 << length for length in self.stock)

    def _change(self, length: int, delta: int) -> None:
        old_count = self.stock[length]
        self.stock[length] = old_count + delta
        if not old_count or not old_count + delta:
            self.present ^= 1 << length

    def _sums(self, total: int, max_length: int) -> Iterator[Bin]:
        """Yield item combinations that sum to ``total``, longest items first.

        A combination's items stay removed from ``stock`` until the generator resumes.
        """
        if not total:
            yield ()
            return
        min_length = (self.present & -self.present).bit_length() - 1
        feasible_mask = (2 << max(total - min_length, 0)) - 1 | 1 << total
        candidates = self.present & feasible_mask & (2 << min(max_length, total)) - 1
        while candidates and self.steps > 0:
            self.steps -= 1
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            if -(-total // length) * min_length > total:
                return
            for count in range(min(self.stock[length], total // length), 0, -1):
                self.steps -= 1
                self._change(length, -count)
                for rest in self._sums(total - count * length, length - 1):
                    yield (length,) * count + rest
                self._change(length, count)

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a subset no longer than it."""
        single_sums, multi_sums = 0, 0
        for length in completion:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        if not waste:
            return bool(multi_sums & self.present)
        dominating_mask = (single_sums | multi_sums | 1) << 1
        width = 1
        while width < waste:
            dominating_mask |= dominating_mask << min(width, waste - width)
            width *= 2
        return bool((multi_sums | dominating_mask) & self.present)

    def _completions(self, spare: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated bins containing the longest item, fullest first.

        Each bin is paired with the remaining waste budget.
        """
        max_length = self.present.bit_length() - 1
        residual = self.capacity - max_length
        self._change(max_length, -1)
        nothing_fits = not self.present & (2 << residual) - 1
        for waste in range(residual if nothing_fits else 0, min(spare, residual) + 1):
            self.steps -= 1
            for completion in self._sums(residual - waste, max_length):
                if not self._dominated(completion, waste):
                    yield (max_length, *completion), spare - waste
        self._change(max_length, 1)

    def run(self, spare: int) -> list[Bin] | None:
        """Return a packing with total waste of at most ``spare``, or None if none exists.

        If the step budget runs out, return the deepest partial packing found.
        """
        stack = [self._completions(spare)]
        bins = []
        deepest = []
        while stack and self.steps > 0:
            next_bin, spare = next(stack[-1], (None, 0))
            if next_bin is None:
                stack.pop()
                deepest = max(deepest, bins, key=len)
                bins = bins[:-1]
                continue
            bins.append(next_bin)
            if not self.present:
                return bins
            stack.append(self._completions(spare))
        return None if self.steps > 0 else max(deepest, bins, key=len)


class PackingResult(NamedTuple):
    """Packed ``bins`` and a proven lower ``bound`` on their count; optimal if the bound is met."""

    bins: list[Bin]
    bound: int


def solve_bin_packing(
    lengths: list[int], capacity: int, steps: float = math.inf
) -> PackingResult:
    """Pack lengths from 1 to ``capacity``, using no more bins than best-fit decreasing.

    The result is optimal unless the search exhausts ``steps``, in which case best-fit decreasing
    completes the deepest partial packing. The budget is in steps, not time, so it is deterministic.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    bound = bin_count_lower_bound(lengths, capacity)
    while len(incumbent) > bound and steps > 0:
        search = _SearchState(lengths, capacity, steps)
        bins = search.run(spare=(len(incumbent) - 1) * capacity - sum(lengths))
        if bins is None:
            return PackingResult(incumbent, len(incumbent))
        unpacked = Counter(lengths) - Counter(
            length for items in bins for length in items
        )
        incumbent = min(
            incumbent,
            bins + best_fit_decreasing(unpacked.elements(), capacity),
            key=len,
        )
        steps = search.steps
    return PackingResult(incumbent, bound)
