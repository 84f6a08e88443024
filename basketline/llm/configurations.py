"""Plan sequence packing from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimises
the fractional number of sequences whose configurations cover the histogram (Gilmore and Gomory, 1961). It is
solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, and each step solves
a knapsack for the highest-value configuration, increases its weight, and lowers the prices of the lengths it covers.

The running time depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LENGTH_CLASSES = 128
_SWEEPS = 20
_LEARNING_RATE = 0.3
_ROUNDS = 3
_PATIENCE = 3
_TOLERANCE = 3e-5


@dataclass(frozen=True)
class Pattern:
    """A packing pattern: the ordered piece ``lengths`` shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that cover ``histogram`` exactly, approximately minimising the number of sequences.

    Each iteration keeps the full sequences of the rounded solution and repacks the rest to consolidate unused
    capacity. Stops when the sequence count is within a relative ``_TOLERANCE`` of the lower bound given by the total
    token count, or when ``_PATIENCE`` consecutive iterations each improve it by no more than that tolerance.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    abs_tolerance = _TOLERANCE * lower_bound
    stalled_rounds = 0
    best = plan = _solve_and_round(histogram, capacity)
    while (
        stalled_rounds < _PATIENCE
        and _count_sequences(best) - lower_bound > abs_tolerance
    ):
        full_patterns = [
            pattern for pattern in plan if sum(pattern.lengths) == capacity
        ]
        plan = full_patterns + _solve_and_round(
            Counter(histogram) - _count_pieces(full_patterns), capacity
        )
        stalled_rounds = (
            0
            if _count_sequences(best) - _count_sequences(plan) > abs_tolerance
            else stalled_rounds + 1
        )
        best = min(best, plan, key=_count_sequences)
    return best


def _count_sequences(patterns: Sequence[Pattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


def _count_pieces(patterns: Sequence[Pattern]) -> Counter[int]:
    piece_counts: Counter[int] = Counter()
    for pattern in patterns:
        for length in pattern.lengths:
            piece_counts[length] += pattern.repeats
    return piece_counts


def _solve_and_round(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Solve the configuration LP and round the solution to integer sequence counts.

    Configurations are rounded in descending order of their lengths, carrying each rounding error to the next, and
    the LP is solved again for the unassigned pieces. The last slot of each rounded configuration is filled by best
    fit. Any pieces left after the final round are packed by best fit alone.
    """
    inventory = _PieceInventory(histogram, capacity)
    inventory.fill([capacity], histogram.get(capacity, 0))
    for _ in range(_ROUNDS):
        if not inventory.lengths:
            break
        max_lengths, sizes, demand = _build_length_classes(inventory)
        carry = 0.0
        for classes, fractional_count in sorted(
            solve_configuration_lp(sizes, demand, capacity).items(), reverse=True
        ):
            num_sequences = round(carry + fractional_count)
            carry += fractional_count - num_sequences
            inventory.fill(
                [int(max_lengths[index]) for index in classes], num_sequences
            )
    while inventory.lengths:
        inventory.fill([inventory.lengths[-1]], inventory.counts[inventory.lengths[-1]])
    return inventory.patterns


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Return fractional configuration counts that cover ``demand``, keyed by descending indices into ``sizes``.

    Each step adds the highest-value configuration until the demand for its limiting size is covered once. When
    every size has been covered ``_SWEEPS`` times, the solution is the average over those sweeps.
    """
    coverage = np.zeros(len(sizes))
    solution: dict[tuple[int, ...], float] = defaultdict(float)
    while (is_active := coverage < _SWEEPS - 1e-9).any():
        prices = is_active * sizes * np.exp(-_LEARNING_RATE * coverage)
        configuration = solve_pricing_knapsack(sizes, prices, capacity)
        unit_coverage = np.bincount(configuration, minlength=len(sizes)) / demand
        is_used = unit_coverage > 0
        step_size = (
            np.minimum(1, _SWEEPS - coverage)[is_used] / unit_coverage[is_used]
        ).min()
        coverage += step_size * unit_coverage
        solution[configuration] += step_size / _SWEEPS
    return dict(solution)


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[int, ...]:
    """Solve the unbounded knapsack by dynamic programming over capacity. ``sizes`` must be in ascending order."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_values[size]:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... copies can represent any item count.
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            last_added[size:][candidate_values > best_values[size:]] = index
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            size, price = 2 * size, 2 * price
    selected, remaining_capacity = [], capacity
    while last_added[remaining_capacity] >= 0:
        selected.append(int(last_added[remaining_capacity]))
        remaining_capacity -= sizes[selected[-1]]
    return tuple(sorted(selected, reverse=True))


def _build_length_classes(
    inventory: _PieceInventory,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket adjacent lengths into LP rows and return each bucket's maximum length, mean length and piece count."""
    buckets = np.array_split(
        np.array(inventory.lengths), min(_MAX_LENGTH_CLASSES, len(inventory.lengths))
    )
    counts = [
        np.array([inventory.counts[length] for length in bucket], dtype=float)
        for bucket in buckets
    ]
    means = [
        round(np.average(bucket, weights=count))
        for bucket, count in zip(buckets, counts)
    ]
    return (
        np.array([bucket[-1] for bucket in buckets]),
        np.array(means),
        np.array([count.sum() for count in counts]),
    )


class _PieceInventory:
    """Tracks unassigned pieces and the packing patterns built so far."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)
        self.patterns: list[Pattern] = []

    def fill(self, max_lengths: Sequence[int], num_sequences: int) -> None:
        """Pack up to ``num_sequences`` sequences, starting each with the longest pieces within ``max_lengths``."""
        while num_sequences > 0 and (lengths := self._one_sequence(max_lengths)):
            used_counts = Counter(lengths)
            repeats = min(
                num_sequences,
                *(
                    self.counts[length] // count
                    for length, count in used_counts.items()
                ),
            )
            for length, count in used_counts.items():
                self.counts[length] -= repeats * count
                if not self.counts[length]:
                    self.lengths.remove(length)
            self.patterns.append(Pattern(tuple(lengths), repeats))
            num_sequences -= repeats

    def _one_sequence(self, max_lengths: Sequence[int]) -> list[int]:
        selected: list[int] = []
        used_counts: Counter[int] = Counter()
        remaining_capacity = self.capacity
        leading_limits = iter(max_lengths[:-1] or max_lengths)
        while True:
            index = (
                bisect_right(
                    self.lengths,
                    min(remaining_capacity, next(leading_limits, remaining_capacity)),
                )
                - 1
            )
            while (
                index >= 0
                and used_counts[self.lengths[index]] == self.counts[self.lengths[index]]
            ):
                index -= 1
            if index < 0:
                return selected
            selected.append(self.lengths[index])
            used_counts[selected[-1]] += 1
            remaining_capacity -= selected[-1]
