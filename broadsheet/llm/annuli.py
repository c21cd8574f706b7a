"""Exact maximum inner product search over vectors sorted by distance to a pivot."""

from __future__ import annotations

import numpy as np

ANNULUS_VECTORS = 256

LOWEST_SCORE = np.iinfo(np.int64).min + 1
_NO_SCORE = LOWEST_SCORE - 1

# Bounds are widened by this fraction of their terms, which far exceeds any floating-point error.
_BOUND_TOLERANCE = 1e-9


def score_upper_bound(
    queries: np.ndarray,
    pivot: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score for each query and each annulus with radii ``inner`` and ``outer``.

    By the triangle inequality, a vector's distance to the query is at least the gap between the query and its
    annulus, and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` with ``|x| <= max_norm``. Its score also cannot exceed
    the pivot's score by more than ``|q| * outer``.
    """
    norm = np.linalg.norm(queries, axis=1, keepdims=True)
    distance = np.linalg.norm(queries - pivot, axis=1, keepdims=True)
    gap = np.maximum(np.maximum(inner - distance, distance - outer), 0)
    bound = np.minimum(
        (norm**2 + max_norm**2 - gap**2) / 2, queries @ pivot[:, None] + norm * outer
    )
    return bound + _BOUND_TOLERANCE * (norm + max_norm + distance + outer) ** 2


def can_reach_score(bound: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return whether ``bound`` allows a score of at least ``score``. Ties count because a smaller id would win."""
    return np.maximum(bound, LOWEST_SCORE) >= score


class Annuli:
    """An index of integer-valued vectors, sorted by distance to ``pivot`` and split into annuli of equal count."""

    def __init__(
        self,
        pivot: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        size: int,
    ):
        order = np.argsort(distances)
        self._pivot, self._size = pivot, size
        self._ids = ids[order]
        self._vectors = vectors[order]
        starts = np.arange(0, len(ids), size)
        self._inner = distances[order][starts]
        self._outer = np.maximum.reduceat(distances[order], starts)
        self._longest = np.maximum.reduceat(
            np.linalg.norm(self._vectors, axis=1), starts
        )
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top ``k`` matches.

        Self-matches and scores below the query's entry in ``min_scores`` are excluded. Each query starts in
        the annulus at its own distance from the pivot and expands alternately inwards and outwards. Annuli
        whose upper bound is below its k-th best score are pruned, and the search stops when none remain.
        """
        bounds = score_upper_bound(
            queries, self._pivot, self._inner, self._outer, self._longest
        )
        num_annuli = len(self._inner)
        start_annuli = np.searchsorted(
            self._outer[:-1], np.linalg.norm(queries - self._pivot, axis=1)
        )
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for offset in sorted(range(1 - num_annuli, num_annuli), key=abs):
            thresholds = np.maximum(min_scores, scores[:, -1])
            active = active[
                can_reach_score(bounds[active].max(axis=1), thresholds[active])
            ]
            if not len(active):
                break
            eligible = active[
                (start_annuli[active] + offset >= 0)
                & (start_annuli[active] + offset < num_annuli)
            ]
            eligible = eligible[
                can_reach_score(
                    bounds[eligible, start_annuli[eligible] + offset],
                    thresholds[eligible],
                )
            ]
            for annulus in np.unique(start_annuli[eligible] + offset):
                group = eligible[start_annuli[eligible] + offset == annulus]
                annulus_slice = slice(annulus * self._size, (annulus + 1) * self._size)
                new_scores = _exact_scores(queries[group], self._vectors[annulus_slice])
                self.scored += new_scores.size
                new_scores[
                    (new_scores < thresholds[group, None])
                    | (query_ids[group, None] == self._ids[annulus_slice])
                ] = _NO_SCORE
                scores[group], ids[group] = _merge_top_k(
                    scores[group], ids[group], new_scores, self._ids[annulus_slice]
                )
                bounds[group, annulus] = -np.inf
        rows, ranks = np.nonzero(scores != _NO_SCORE)
        return query_ids[rows], ids[rows, ranks], scores[rows, ranks]


def _exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products exactly, clipping them to the 64-bit integer range."""
    if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max() < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(queries) @ to_python_int(vectors).T, LOWEST_SCORE, -LOWEST_SCORE
    ).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each row of ``new_scores`` into that row's top-k scores and ids, breaking ties by smaller id."""
    k = scores.shape[1]
    ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    is_candidate = (scores >= np.partition(scores, -k, axis=1)[:, -k, None]) & (
        scores != _NO_SCORE
    )
    is_candidate[:, :k] = True
    rows, _ = np.nonzero(is_candidate)
    order = np.lexsort([ids[is_candidate], ~scores[is_candidate], rows])
    top_k_indices = order[
        np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(k)
    ]
    return scores[is_candidate][top_k_indices], ids[is_candidate][top_k_indices]
