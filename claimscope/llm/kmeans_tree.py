"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class KMeansTree(NamedTuple):
    """A tree with one row of ``centres`` per node, root first. The children of node i are ``range(*children[i])``."""

    centres: np.ndarray
    children: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, stop = self.children[node]
            if start < stop:
                leaves[rows] = assignments = start + _nearest_centre(
                    vectors[rows], self.centres[start:stop]
                )
                stack += [
                    (child, rows[assignments == child])
                    for child in np.unique(assignments)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent takes the nearest child at every level and queues its siblings. The next descent starts
        from the queued node that is nearest to the query.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := range(*self.children[node]):
                distances = np.square(
                    self.centres[child_ids.start : child_ids.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), child_ids))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node

    def grafted(self, subtrees: Iterable[tuple[int, "KMeansTree"]]) -> "KMeansTree":
        """Return a new tree with each subtree rooted at the given leaf. Existing node IDs are preserved."""
        centres = [self.centres]
        children = [self.children.copy()]
        num_nodes = len(self.centres)
        for leaf, subtree in subtrees:
            children[0][leaf] = subtree.children[0] + num_nodes - 1
            centres.append(subtree.centres[1:])
            children.append(subtree.children[1:] + num_nodes - 1)
            num_nodes += len(subtree.centres) - 1
        return KMeansTree(np.concatenate(centres), np.concatenate(children))


def build_tree(
    sample: np.ndarray, branching: int, leaf_rows: int, seed: int
) -> KMeansTree:
    """Split the sample's distinct vectors with k-means until no leaf holds more than ``leaf_rows`` of them."""
    rng = np.random.default_rng(seed)
    node_vectors = [np.unique(sample, axis=0)]
    centres = [np.zeros(sample.shape[1])]
    children = []
    while len(children) < len(centres):
        vectors, node_vectors[len(children)] = node_vectors[len(children)], None
        child_centres, clusters = _kmeans_split(
            vectors, min(branching, -(-len(vectors) // leaf_rows)), rng
        )
        children.append((len(centres), len(centres) + len(clusters)))
        node_vectors += clusters
        centres += child_centres
    return KMeansTree(np.array(centres), np.array(children))


def _kmeans_split(
    vectors: np.ndarray, k: int, rng: np.random.Generator, iterations: int = 12
) -> tuple[list, list]:
    """Run Lloyd's algorithm and return the centres and clusters, or empty lists if no split is needed or possible."""
    if k < 2:
        return [], []
    clusters = vectors[rng.choice(len(vectors), k, replace=False), None]
    for _ in range(iterations):
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
        assignments = _nearest_centre(vectors, centres)
        clusters = [
            vectors[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
    return (
        (list(centres[np.unique(assignments)]), clusters)
        if len(clusters) > 1
        else ([], [])
    )


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    origin = centres.mean(axis=0)
    centres = centres - origin
    return (np.square(centres).sum(axis=1) - 2 * (vectors - origin) @ centres.T).argmin(
        axis=1
    )
