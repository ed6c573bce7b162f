"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact inner product search over integer vectors.

Each vector is split into two subvectors, each assigned to its nearest codeword. A pair of codewords defines a cell.
A subvector's score is at most its codeword's score plus the codeword's radius times the query subvector's norm.
The two bounds sum to an upper bound for the cell, so a search that visits cells in descending bound order can
terminate early without missing a better result.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Integers below this limit sum exactly in float64, the fastest dtype for dot products.
_EXACT_DOUBLE_LIMIT = 2.0**52

# Bounds are padded by this fraction of the norms involved, which far exceeds any rounding error.
_TOLERANCE = 1e-9

# Number of rows to buffer before the first top-k update. The batch size doubles after each update.
_INITIAL_SCAN_SIZE = 256


class Codebook(NamedTuple):
    """The centroids of one subspace and the distance from each to its farthest assigned subvector."""

    centres: np.ndarray
    radii: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query subvector's score against the rows assigned to each codeword."""
        padded_radii = self.radii + _TOLERANCE * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        return (
            queries @ self.centres.T
            + np.linalg.norm(queries, axis=-1, keepdims=True) * padded_radii
        )


def split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(float, copy=False), 2, axis=-1)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the distance to it."""
    codes = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return codes, np.linalg.norm(points - centres[codes], axis=1)


def fit_centres(
    points: np.ndarray, n_clusters: int, iterations: int = 10
) -> np.ndarray:
    """Fit up to ``n_clusters`` k-means centroids with Lloyd's algorithm, initialized from the first distinct points."""
    centres = np.array(
        list({point.tobytes(): point for point in points}.values())[:n_clusters]
    )
    for _ in range(iterations):
        codes = nearest(points, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, codes, points)
        cluster_sizes = np.bincount(codes, minlength=len(centres))[:, None]
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        )
    return centres


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield every ``(first[i] + second[j], i, j)`` in descending order of sum. The heap holds only the frontier."""
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    row_keys = (-first[rows]).tolist()
    column_keys = (-second[columns]).tolist()
    heap = [(row_keys[0] + column_keys[0], 0, 0)]
    while heap:
        negated_sum, row, column = heapq.heappop(heap)
        yield -negated_sum, rows[row], columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_keys[row + 1] + column_keys[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_keys[row] + column_keys[column + 1], row, column + 1)
            )


class Tile:
    """A partition of the index. Rows must be sorted by ``codes``, and radii are computed from these rows only.

    ``rows_scored`` counts the inner products computed across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        codes: np.ndarray,
        vectors: np.ndarray,
        centres: list[np.ndarray],
    ):
        self.ids, self.rows_scored = ids, 0
        self._vectors = vectors
        self._doubles = vectors.astype(float)
        self._longest = np.linalg.norm(self._doubles, axis=1).max()
        self._codebooks, local_codes = [], []
        for subvectors, subspace_codes, subspace_centres in zip(
            split_subvectors(self._doubles), codes, centres
        ):
            unique_codes, inverse = np.unique(subspace_codes, return_inverse=True)
            radii = np.zeros(len(unique_codes))
            np.maximum.at(
                radii,
                inverse,
                np.linalg.norm(subvectors - subspace_centres[subspace_codes], axis=1),
            )
            self._codebooks.append(Codebook(subspace_centres[unique_codes], radii))
            local_codes.append(inverse)
        starts = np.append(0, np.flatnonzero(np.diff(codes).any(axis=0)) + 1)
        spans = zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])
        self._cells = dict(
            zip(zip(*(inverse[starts].tolist() for inverse in local_codes)), spans)
        )

    def search(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of the top ``k`` eligible rows in each score window, breaking ties by smaller id.

        Once a window has ``k`` results, its minimum score is raised to the k-th best. The search stops when the
        next cell's upper bound is below the minimum score of every window.
        """
        is_exact = np.linalg.norm(query) * self._longest < _EXACT_DOUBLE_LIMIT
        vectors, q = (
            (self._doubles, query.astype(float))
            if is_exact
            else (self._vectors, query.astype(np.int64))
        )
        results, min_scores = [(self.ids[:0], self.ids[:0])] * len(
            min_scores
        ), min_scores.copy()

        def update_top_k(spans: list[tuple[int, int]]) -> None:
            rows = np.concatenate([np.arange(*span) for span in spans])
            scores = np.concatenate(
                [vectors[start:stop].dot(q) for start, stop in spans]
            ).astype(np.int64)
            self.rows_scored += len(rows)
            is_candidate = eligible[rows] & (scores >= min_scores.min())
            ids = self.ids[rows[is_candidate]]
            scores = scores[is_candidate]
            for i, (top_ids, top_scores) in enumerate(results):
                in_window = (scores >= min_scores[i]) & (scores <= max_scores[i])
                merged_ids = np.append(top_ids, ids[in_window])
                merged_scores = np.append(top_scores, scores[in_window])
                top_k = np.lexsort((merged_ids, -merged_scores))[:k]
                results[i] = merged_ids[top_k], merged_scores[top_k]
                min_scores[i] = (
                    merged_scores[top_k[-1]] if len(top_k) == k else min_scores[i]
                )

        pending_spans = []
        pending_rows = 0
        batch_size = _INITIAL_SCAN_SIZE
        threshold = int(min_scores.min())
        for bound, *cell in multi_sequence(
            *(
                cb.bounds(subvec)
                for cb, subvec in zip(self._codebooks, split_subvectors(query))
            )
        ):
            if bound < threshold:
                break
            if span := self._cells.get(tuple(cell)):
                pending_spans.append(span)
                pending_rows += span[1] - span[0]
                if pending_rows >= batch_size:
                    update_top_k(pending_spans)
                    pending_spans = []
                    pending_rows = 0
                    batch_size = 2 * batch_size
                    threshold = int(min_scores.min())
        if pending_spans:
            update_top_k(pending_spans)
        return results
