"""Bin completion (Korf, 2002 and 2003): branch and bound over whole bins.

Each level of the search completes the bin containing the largest remaining item. It tries only
*undominated* completions, fullest first, and prunes a branch once its waste rules out improving on
the best packing so far. The initial incumbent comes from best-fit decreasing.

With thousands of items, the search cannot backtrack to a poor early choice within any practical
budget. If the budget is exhausted, ``pack_bins`` therefore fixes the leading well-filled bins of
the best-fit packing and searches over the remaining items.

``stock`` is a histogram of the remaining items by length. Subset sums are stored as integer
bitsets.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

Bin = list[int]

# A search is considered stalled once it has evaluated this many more completions than it has items.
EXTRA_SEARCH_BUDGET = 2_000
# Maximum waste fractions for a bin to count as well filled, tried in order.
TOLERATED_WASTE = (1 / 16, 1 / 8, 1 / 32, 3 / 32, 3 / 64, 1 / 4, 1 / 64, 0)


def best_fit(lengths: list[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest bin it fits."""
    bins = []
    bins_by_space = defaultdict(list)
    space_bits = 0
    for length in sorted(lengths, reverse=True):
        if feasible_bits := space_bits >> length:
            free_space = length + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_bits ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_space[free_space - length].append(target_bin)
        space_bits |= 1 << (free_space - length)
    return bins


def waste_lower_bound(length_counts: np.ndarray) -> int:
    """Return a lower bound on waste: the space beside large items that small items cannot fill."""
    capacity = len(length_counts) - 1
    gaps = np.arange((capacity + 1) // 2)
    return int(
        np.cumsum(gaps * (length_counts[capacity - gaps] - length_counts[gaps])).max()
    )


class BinCompletionSearch:
    """Branch-and-bound search over one set of items, limited to ``budget`` completions.

    Args:
        evenly: break ties between equally full bins by preferring the most frequent lengths rather
            than the longest. This keeps the remaining lengths varied when there are few short items
            to fill gaps.
    """

    def __init__(
        self, lengths: list[int], capacity: int, budget: float, evenly: bool = False
    ) -> None:
        self.capacity = capacity
        self.evenly = evenly
        self.budget = budget
        self.total = sum(lengths)
        self.stock = np.bincount(lengths, minlength=capacity + 1)
        self.best = best_fit(lengths, capacity)

    def _move(self, items: Bin, delta: int) -> None:
        for length in items:
            self.stock[length] += delta

    def _is_dominated(self, completion: Bin) -> bool:
        """Return whether an excluded item could be added or replace a subset no larger than it."""
        self._move(completion, -1)
        excluded_bits = int.from_bytes(
            np.packbits(self.stock > 0, bitorder="little"), "little"
        )
        self._move(completion, 1)
        single_sums = multi_sums = 0
        for length in completion[1:]:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        sums = 1 | single_sums | multi_sums
        waste = self.capacity - sum(completion)
        gains = range(1, waste + 1)
        return bool(excluded_bits & multi_sums) or any(
            excluded_bits >> gain & sums for gain in gains
        )

    def _subsets(self, largest: int, max_waste: int) -> Iterator[Bin]:
        """Yield all completions for the largest item, fullest first, then by preferred lengths."""
        free_space = self.capacity - largest
        available = self.stock[: free_space + 1] - (
            np.arange(free_space + 1) == largest
        )
        lengths = np.flatnonzero(available).tolist()
        if self.evenly:
            lengths.sort(key=available.tolist().__getitem__)
        counts = available[lengths].tolist()
        # reachable[n] holds the subset sums of the first n lengths, to skip infeasible branches.
        reachable = [1]
        sums = 1
        capacity_mask = (2 << free_space) - 1
        for length, count in zip(lengths, counts):
            for _ in range(min(count, free_space // length)):
                sums |= sums << length & capacity_mask
            reachable.append(sums)

        def find_subsets(remaining: int, limit: int) -> Iterator[Bin]:
            if remaining == 0:
                yield []
                return
            if not self.evenly:
                limit = bisect_right(lengths, remaining, hi=limit)
            for index in reversed(range(limit)):
                length = lengths[index]
                for n_items in range(min(counts[index], remaining // length), 0, -1):
                    if reachable[index] >> (remaining - n_items * length) & 1:
                        for subset in find_subsets(remaining - n_items * length, index):
                            yield [length] * n_items + subset

        for target_sum in range(free_space, max(free_space - max_waste, 0) - 1, -1):
            if sums >> target_sum & 1:
                yield from (
                    [largest, *subset]
                    for subset in find_subsets(target_sum, len(lengths))
                )

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions for the largest remaining item."""
        largest = int(np.flatnonzero(self.stock)[-1])
        free_space = self.capacity - largest
        if self.stock[free_space] > (free_space == largest):
            self.budget -= 1
            yield [largest, free_space]
            return
        for completion in self._subsets(largest, max_waste):
            self.budget -= 1
            if self.budget < 0:
                return
            if not self._is_dominated(completion):
                yield completion

    def _branches(self, max_waste: int) -> Iterator[Bin]:
        """Like ``fillings``, but retain no subset-sum tables until the search backtracks here."""
        if first := list(islice(self.fillings(max_waste), 1)):
            yield from first
            yield from islice(self.fillings(max_waste), 1, None)

    def _spare(self) -> int:
        """Return the maximum waste of any packing that improves on the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total

    def run(self) -> list[Bin]:
        """Return the best packing found; it is optimal unless the budget ran out."""
        min_waste = waste_lower_bound(self.stock)
        path = []
        waste = 0
        stack = [self._branches(self._spare())]
        while stack and self._spare() >= min_waste and self.budget > 0:
            if len(path) == len(stack):
                waste -= self.capacity - sum(path[-1])
                self._move(path.pop(), 1)
            completion = next(stack[-1], None)
            if (
                completion is None
                or waste + self.capacity - sum(completion) > self._spare()
            ):
                stack.pop()
                continue
            path.append(completion)
            waste += self.capacity - sum(completion)
            self._move(completion, -1)
            if len(path) * self.capacity - waste == self.total:
                self.best = list(path)
            elif waste + waste_lower_bound(self.stock) <= self._spare():
                stack.append(self._branches(self._spare() - waste))
        return self.best


class Packing(NamedTuple):
    """Packed bins and an upper bound on the optimality gap, measured in bins."""

    bins: list[Bin]
    gap: int


def pack_bins(lengths: list[int], capacity: int, fillings_per_item: float) -> Packing:
    """Pack items, trying about ``fillings_per_item`` completions each; infinity gives the optimum."""
    budget = fillings_per_item * (len(lengths) + EXTRA_SEARCH_BUDGET)

    def run_search(items: list[int], evenly: bool) -> BinCompletionSearch:
        nonlocal budget
        run_budget = (
            budget
            if math.isinf(budget)
            else min(budget, len(items) + EXTRA_SEARCH_BUDGET)
        )
        search = BinCompletionSearch(items, capacity, run_budget, evenly)
        search.run()
        budget -= run_budget - search.budget
        return search

    full_search = run_search(lengths, evenly=False)
    if full_search.budget > 0:
        return Packing(full_search.best, gap=0)
    min_waste = waste_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    best, min_bins = full_search.best, math.ceil(
        (full_search.total + min_waste) / capacity
    )
    initial_bins = best_fit(lengths, capacity)
    for tolerance in TOLERATED_WASTE:
        if budget <= 0 or len(best) == min_bins:
            break
        n_fixed = next(
            (
                n
                for n, items in enumerate(initial_bins)
                if sum(items) < (1 - tolerance) * capacity
            ),
            0,
        )
        tail_search = run_search(
            list(chain.from_iterable(initial_bins[n_fixed:])), evenly=True
        )
        best = min(best, initial_bins[:n_fixed] + tail_search.best, key=len)
    return Packing(best, len(best) - min_bins)
