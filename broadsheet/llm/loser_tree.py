"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Iterable[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs in sorted order, with one comparison per tree level. Items must not be None.

    Each internal node stores the loser of its comparison, so the winning run's next item is only compared with
    the losers on its path to the root. Runs are read lazily, advancing only after the previous item is consumed.
    """
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    n_runs = len(runs)
    if not n_runs:
        return

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
