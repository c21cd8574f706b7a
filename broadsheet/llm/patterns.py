"""Sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np

Pattern = tuple[int, ...]

PATTERN_DEPTH = 3


def plan_patterns(
    histogram: np.ndarray, depth: int = PATTERN_DEPTH
) -> list[tuple[Pattern, int]]:
    """Return (length pattern, sequence count) pairs that pack exactly the items in ``histogram``.

    ``histogram[n]`` is the number of items of length ``n``, from 0 (always empty) up to the capacity. Repeat
    counts are fitted for all full patterns of at most ``depth`` items and then rounded. Remaining items are packed
    into patterns of any depth. The best combination of two rounding modes and two fill strategies is returned.
    """
    candidates = enumerate_full_patterns(len(histogram) - 1, depth)
    candidates = candidates[
        ((histogram[candidates] > 0) | (candidates == 0)).all(axis=1)
    ]
    repeats = fit_repeats(candidates, histogram)
    fitted = [
        (tuple(filter(None, candidates[i].tolist())), repeats[i] + 1e-6)
        for i in np.flatnonzero(repeats)
    ]
    plans = (
        _round_and_pack_remainder(fitted, histogram, round_fn, fill_fn)
        for round_fn in (round, int)
        for fill_fn in (_best_fit, _longest)
    )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _round_and_pack_remainder(
    fitted: list[tuple[Pattern, float]],
    histogram: np.ndarray,
    round_fn: Callable[[float], int],
    fill_fn: Callable[[int, Iterable[int]], list[int]],
) -> list[tuple[Pattern, int]]:
    """Round the repeat counts, capped by the available items, then pack the rest longest first with ``fill_fn``."""
    remaining, plan = histogram.tolist(), Counter()

    def allocate(pattern: Pattern, requested: int) -> None:
        length_counts = Counter(pattern)
        count = min(
            requested,
            *(
                remaining[length] // occurrences
                for length, occurrences in length_counts.items()
            ),
        )
        plan[pattern] += count
        for length, occurrences in length_counts.items():
            remaining[length] -= count * occurrences

    for pattern, count in fitted:
        allocate(pattern, int(count))
    for pattern, count in sorted(fitted, key=lambda item: -(item[1] % 1)):
        allocate(pattern, round_fn(count % 1))
    for space, first_length in enumerate(range(len(remaining) - 1, 0, -1)):
        while remaining[first_length]:
            candidate_lengths = (
                length
                for length in range(min(first_length, space), 0, -1)
                for _ in range(
                    min(remaining[length] - (length == first_length), space // length)
                )
            )
            allocate(
                (first_length, *fill_fn(space, candidate_lengths)),
                remaining[first_length],
            )
    return sorted((+plan).items(), reverse=True)


def enumerate_full_patterns(capacity: int, depth: int) -> np.ndarray:
    """Return all patterns of at most ``depth`` lengths that sum to ``capacity``, as descending, zero-padded rows."""

    def generate_patterns(
        space: int, num_items: int, max_length: int
    ) -> Iterator[Pattern]:
        if num_items == 1:
            yield (space,)
            return
        for first in range(-(-space // num_items), min(space, max_length) + 1):
            yield from (
                (first, *rest)
                for rest in generate_patterns(space - first, num_items - 1, first)
            )

    return np.fromiter(
        generate_patterns(capacity, depth, capacity), np.dtype((np.int64, (depth,)))
    )


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts for ``patterns`` that minimise the squared error against ``histogram``.

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than there are lengths, so
    the rounding error is small.
    """
    active_set = _ActiveSet(patterns, histogram)
    slot_lengths = np.ascontiguousarray(patterns.T)
    tolerance = 1e-7 * max(histogram.max(), 1)
    while len(patterns):
        gains = active_set.residual()[slot_lengths].sum(axis=0)
        if gains.max() <= tolerance or not active_set.add(gains.argmax()):
            break
        active_set.descend()
    repeats = np.zeros(len(patterns))
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """The active patterns and an incrementally updated square root of their inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray):
        self._patterns = patterns
        self._histogram = histogram
        self._storage = np.zeros((len(histogram), len(histogram)))
        self.members = np.empty(0, np.int64)
        self.repeats = np.empty(0)

    @property
    def _root(self) -> np.ndarray:
        return self._storage[: len(self.members), : len(self.members)]

    def residual(self) -> np.ndarray:
        """Return the residual item count for each length, with 0 for the padding length."""
        lengths = self._patterns[self.members]
        used = np.bincount(
            lengths.ravel(),
            np.repeat(self.repeats, lengths.shape[1]),
            len(self._histogram),
        )
        return np.append(0, (self._histogram - used)[1:])

    def add(self, pattern_index: int) -> bool:
        """Add a pattern with zero repeats, or return False if it is linearly dependent on the active patterns."""
        column = np.bincount(
            self._patterns[pattern_index], minlength=len(self._histogram)
        )
        column[0] = 0
        products = column[self._patterns[self.members]].sum(axis=1)
        projection = products[products > 0] @ self._root[products > 0]
        schur_complement = column @ column - projection @ projection
        if schur_complement < 1e-9:
            return False
        size = len(self.members)
        self._storage[size, :size] = 0
        self._storage[: size + 1, size] = np.append(
            -self._root @ projection, 1
        ) / np.sqrt(schur_complement)
        self.members, self.repeats = np.append(self.members, pattern_index), np.append(
            self.repeats, 0
        )
        return True

    def descend(self) -> None:
        """Step to the active set's least-squares solution, removing patterns whose repeat count reaches zero."""
        while True:
            step = self._root @ (
                self.residual()[self._patterns[self.members]].sum(axis=1) @ self._root
            )
            step_limits = np.divide(
                self.repeats, -step, out=np.full(len(step), np.inf), where=step < 0
            )
            self.repeats = np.maximum(
                self.repeats + min(step_limits.min(), 1) * step, 0
            )
            if step_limits.min() >= 1:
                return
            self._remove(step_limits.argmin())

    def _remove(self, position: int) -> None:
        # A Householder reflection zeroes this row except in the last column, so both can then be dropped.
        root = self._root
        reflector = self._root[position].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        root -= np.outer(root @ reflector, 2 * reflector / (reflector @ reflector))
        for array in (root, self.members, self.repeats):
            array[position] = array[-1]
        self.members, self.repeats = self.members[:-1], self.repeats[:-1]


def _longest(space: int, offered: Iterable[int]) -> list[int]:
    """Greedily select each length in ``offered`` (sorted descending) that still fits, as in best-fit decreasing."""
    selected = []
    for length in offered:
        if length <= space:
            selected.append(length)
            space -= length
    return selected


def _best_fit(space: int, offered: Iterable[int]) -> list[int]:
    """Select the subset of ``offered`` (sorted descending) that best fills ``space``, avoiding short items on ties."""
    # Subset-sum bitset: bit n of `subset_sums` is set if some subset of the items seen so far sums to n.
    subset_sums, history = 1, []
    for length in offered:
        history.append((length, subset_sums))
        subset_sums = (subset_sums | subset_sums << length) & ((2 << space) - 1)
        if subset_sums >> space:
            break
    pattern = []
    remaining = subset_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining & 1:
            pattern.append(length)
            remaining -= length
    return pattern[::-1]
