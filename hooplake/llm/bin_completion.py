"""Bin completion (Korf, 2002 and 2003) on a histogram of lengths.

``counts[n]`` is the number of items of length ``n``, and the bin capacity is the last index. Identical bins
are processed together, so time and memory depend on the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Search steps between attempts to improve the incumbent by completing the partial packing with best fit.
STEPS_BETWEEN_INCUMBENTS = 64


class Pattern(NamedTuple):
    """The item lengths in a bin, and the number of bins packed that way."""

    lengths: tuple[int, ...]
    copies: int


def bins_used(patterns: list[Pattern]) -> int:
    return sum(pattern.copies for pattern in patterns)


def pack_best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack with best-fit decreasing: place each item, longest first, in the fullest bin that can hold it."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(open_bins, (length,))
            free_space, (contents, copies) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, Pattern((), remaining))
            )
            per_bin = min(free_space // length, remaining)
            bins_filled = min(copies, remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * length,
                    Pattern(contents + (length,) * per_bin, bins_filled),
                ),
            )
            if contents and bins_filled < copies:
                insort(open_bins, (free_space, Pattern(contents, copies - bins_filled)))
            remaining -= per_bin * bins_filled
    return [pattern for _, pattern in open_bins]


def compute_bin_lower_bound(counts: np.ndarray) -> int:
    """Compute the Martello-Toth lower bound: space left by long items is wasted unless short items can fill it."""
    capacity = len(counts) - 1
    residuals = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return -(-(_total_length(counts) + int(waste)) // capacity)


def complete_bins(counts: np.ndarray, steps: int) -> list[Pattern]:
    """Pack all items by branch and bound, using no more bins than :func:`pack_best_fit`.

    Each search level completes a bin containing the longest remaining item. The packing is optimal if the
    search ends before evaluating ``steps`` completions. Otherwise the best packing so far is returned.
    """
    incumbent = pack_best_fit(counts)
    lower_bound = compute_bin_lower_bound(counts)
    upper_bound = bins_used(incumbent)
    remaining = counts.copy()
    bin_count = 0
    path: list[Pattern] = []
    stack = [_generate_branches(remaining, upper_bound - 1)]
    for step in range(1, steps + 1):
        if upper_bound == lower_bound or not stack:
            break
        if len(path) == len(stack):
            last_branch = path.pop()
            np.add.at(remaining, list(last_branch.lengths), last_branch.copies)
            bin_count -= last_branch.copies
        try:
            branch = next(stack[-1])
        except StopIteration:
            stack.pop()
            continue
        if branch is None:
            continue
        path.append(branch)
        np.subtract.at(remaining, list(branch.lengths), branch.copies)
        bin_count += branch.copies
        if bin_count + compute_bin_lower_bound(remaining) >= upper_bound:
            continue
        if step % STEPS_BETWEEN_INCUMBENTS == 0 or not remaining.any():
            incumbent = min(incumbent, path + pack_best_fit(remaining), key=bins_used)
            upper_bound = bins_used(incumbent)
        if remaining.any():
            stack.append(_generate_branches(remaining, upper_bound - 1 - bin_count))
    return incumbent


def _total_length(counts: np.ndarray) -> int:
    return int(counts @ np.arange(len(counts)))


def _generate_branches(counts: np.ndarray, max_bins: int) -> Iterator[Pattern | None]:
    """Yield patterns containing the longest item, fullest first, within the waste budget implied by ``max_bins``.

    Each pattern is yielded with the maximum number of copies and then with one, which keeps the search complete.
    Dominated completions yield None so that the caller can count them against its step limit.
    """
    capacity = len(counts) - 1
    longest = int(np.flatnonzero(counts)[-1])
    free_space = capacity - longest
    max_waste = max_bins * capacity - _total_length(counts)
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == longest)
    bounds = _compute_subset_sum_bounds(other_counts)
    for waste in range(min(free_space, max_waste) + 1):
        for completion in _generate_completions(
            other_counts, bounds, free_space - waste, free_space
        ):
            if _is_dominated(completion, other_counts, waste):
                yield None
                continue
            lengths = (longest, *completion)
            max_copies = min(
                int(counts[length]) // count
                for length, count in Counter(lengths).items()
            )
            yield Pattern(lengths, max_copies)
            if max_copies > 1:
                yield Pattern(lengths, 1)


def _compute_subset_sum_bounds(counts: np.ndarray) -> np.ndarray:
    """Return the smallest maximum item length that can reach each subset sum, or ``len(counts)`` if unreachable."""
    size = len(counts)
    bounds = np.full(size, size, np.int32)
    bounds[0], reachable, full_mask = 0, 1, (1 << size) - 1
    for length in np.flatnonzero(counts).tolist():
        prev_reachable = reachable
        for _ in range(min(counts[length], size // length)):
            reachable |= (reachable << length) & full_mask
        new_sums = reachable ^ prev_reachable
        while new_sums:
            total = new_sums.bit_length() - 1
            bounds[total] = length
            new_sums ^= 1 << total
        if reachable == full_mask:
            break
    return bounds


def _generate_completions(
    counts: np.ndarray, bounds: np.ndarray, target: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield every combination of items up to ``max_length`` that sums to ``target``, longest items first."""
    if target == 0:
        yield ()
        return
    for length in range(min(max_length, target), bounds[target] - 1, -1):
        for count in range(min(counts[length], target // length), 0, -1):
            if bounds[target - count * length] < length:
                for rest in _generate_completions(
                    counts, bounds, target - count * length, length - 1
                ):
                    yield (length,) * count + rest


def _is_dominated(completion: tuple[int, ...], counts: np.ndarray, waste: int) -> bool:
    """Return whether an excluded item could be added to the completion, replace a shorter item, or replace several."""
    excluded = counts - np.bincount(np.array(completion, int), minlength=len(counts))
    item_lengths, multi_item_sums = set(), set()
    for length in completion:
        multi_item_sums |= {total + length for total in item_lengths | multi_item_sums}
        item_lengths.add(length)
    ranges = [(total + 1, total + waste) for total in {0, *item_lengths}] + [
        (total, total + waste) for total in multi_item_sums
    ]
    return any(excluded[low : high + 1].any() for low, high in ranges)
