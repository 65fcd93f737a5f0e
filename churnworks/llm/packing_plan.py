"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of piece lengths and represents identical sequences as one
pattern. Its size therefore depends on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

from churnworks.llm.configuration_lp import optimise_configurations


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences; `contents` lists its (length, repeats) in order."""

    sequences: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()

    def with_pieces(self, sequences: int, length: int, repeats: int) -> "Pattern":
        return Pattern(
            sequences, self.free - length * repeats, (*self.contents, (length, repeats))
        )


def plan_sequences(
    counts: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[Pattern]:
    """Return packing patterns that hold exactly `counts[length]` pieces of each length.

    1. Sort pieces longer than `large_share` of the capacity into `groups` equal-count groups, and
       round each length up to its group's maximum.
    2. Solve the configuration LP for this small set of sizes.
    3. Replace the rounded pieces with actual pieces.
    4. Pack small pieces, and large ones left over from rounding down the LP solution, using
       best-fit decreasing.
    """
    large_counts = {
        n: count for n, count in counts.items() if large_share * capacity < n < capacity
    }
    patterns = (
        list(_pack_rounded(large_counts, groups, capacity)) if large_counts else []
    )
    remaining_counts = Counter(counts)
    for pattern in patterns:
        for length, repeats in pattern.contents:
            remaining_counts[length] -= pattern.sequences * repeats
    return _pack_best_fit_decreasing(patterns, remaining_counts, capacity)


def _apply_linear_grouping(counts: Mapping[int, int], groups: int) -> Counter[int]:
    """Return the number of pieces rounded up to each size, in descending order of size."""
    per_group = -(-sum(counts.values()) // groups)
    rounded_counts, group_remaining = Counter(), 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not group_remaining:
                rounded_size, group_remaining = length, per_group
            num_assigned = min(count, group_remaining)
            rounded_counts[rounded_size] += num_assigned
            count = count - num_assigned
            group_remaining = group_remaining - num_assigned
    return rounded_counts


def _pack_rounded(
    counts: Mapping[int, int], groups: int, capacity: int
) -> Iterator[Pattern]:
    sizes, demand = np.array(list(_apply_linear_grouping(counts, groups).items())).T
    configurations, usage_counts = optimise_configurations(sizes, demand, capacity)
    unassigned = sorted(counts.items())
    for configuration, num_sequences in zip(
        configurations.T, np.floor(usage_counts + 1e-6)
    ):
        patterns = [Pattern(int(num_sequences), capacity)]
        slot_sizes = np.repeat(sizes, configuration)
        for reserved in (slot_sizes.sum() - slot_sizes.cumsum()).tolist():
            patterns = [
                new
                for old in patterns
                for new in _fill_rounded_slot(old, reserved, unassigned)
            ]
        yield from (pattern for pattern in patterns if pattern.contents)


def _fill_rounded_slot(
    pattern: Pattern, reserved: int, unassigned: list[tuple[int, int]]
) -> Iterator[Pattern]:
    """Assign each sequence the longest piece that leaves `reserved` capacity free.

    Pieces are removed in place from `unassigned`, a sorted list of (length, count). Choosing the
    longest reclaims the capacity lost to rounding. A piece from a group of longer pieces frees a
    slot there for the piece it displaces, so no piece loses its slot.
    """
    num_unfilled = pattern.sequences
    max_length = pattern.free - reserved
    while num_unfilled > 0 and (
        fit_end := bisect_right(unassigned, max_length, key=itemgetter(0))
    ):
        length, count = unassigned.pop(fit_end - 1)
        num_assigned = min(count, num_unfilled)
        if num_assigned < count:
            unassigned.insert(fit_end - 1, (length, count - num_assigned))
        num_unfilled -= num_assigned
        yield pattern.with_pieces(num_assigned, length, 1)
    if num_unfilled > 0:
        yield pattern._replace(sequences=num_unfilled)


def _pack_best_fit_decreasing(
    patterns: list[Pattern], counts: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack pieces in bulk, longest first, into the sequences where they leave the least free space."""
    by_free_space = attrgetter("free")
    patterns = sorted(patterns, key=by_free_space)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(patterns, length, key=by_free_space)
            is_new = index == len(patterns)
            best_fit = Pattern(count, capacity) if is_new else patterns.pop(index)
            repeats = min(count, best_fit.free // length)
            num_filled = min(count // repeats, best_fit.sequences)
            insort(
                patterns,
                best_fit.with_pieces(num_filled, length, repeats),
                key=by_free_space,
            )
            if not is_new and (num_unchanged := best_fit.sequences - num_filled):
                insort(
                    patterns,
                    best_fit._replace(sequences=num_unchanged),
                    key=by_free_space,
                )
            count -= num_filled * repeats
    return patterns
