"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, buffering one item per run. Ties are broken by run order. Items must not be None.

    Each internal node stores the run that lost the comparison at that node. Advancing the winning run only repeats
    the comparisons on its path to the root, so merging k runs takes log2(k) comparisons per item.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def sorts_before(run: int, other_run: int) -> bool:
        if heads[run] is None or heads[other_run] is None:
            return heads[other_run] is None
        return (heads[run], run) < (heads[other_run], other_run)

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
