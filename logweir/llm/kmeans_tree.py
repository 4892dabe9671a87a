"""A hierarchical k-means tree with best-bin-first traversal.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", 2014.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12
# A node is ranked by its mean score plus this many standard deviations of its members' scores.
_OPTIMISM = 3.0


@dataclass(frozen=True)
class KMeansTree:
    """Centroids, per-component standard deviations and children, indexed by node ID (root is 0)."""

    centres: np.ndarray
    deviations: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, points: np.ndarray, leaves: int, branching: int, seed: int = 0
    ) -> "KMeansTree":
        """Split ``points`` breadth-first with k-means into about ``leaves`` clusters."""
        if not len(points):
            return cls(np.zeros((1, points.shape[1])), np.zeros(1), [range(0)])
        rng = np.random.default_rng(seed)
        leaf_size = max(len(points) / leaves, 1)
        queue, next_node_id = deque([points]), 1
        centres, deviations, children = [], [], []
        while queue:
            members = queue.popleft()
            clusters = _k_means(
                members, min(branching, round(len(members) / leaf_size)), rng
            )
            centres.append(members.mean(axis=0))
            deviations.append(math.sqrt(members.var(axis=0).mean()))
            children.append(range(next_node_id, next_node_id + len(clusters)))
            next_node_id += len(clusters)
            queue.extend(clusters)
        return cls(np.array(centres), np.array(deviations), children)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nodes[rows] = children.start + _assign_clusters(
                    points[rows], self.centres[children]
                )
                stack += [
                    (child, rows[nodes[rows] == child])
                    for child in np.unique(nodes[rows])
                ]
        return nodes

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, prioritized by their estimated maximum inner product with ``query``.

        Each descent follows the best child and queues its siblings; the next starts from the
        highest-scoring node in the queue.
        """
        deviation_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                span = slice(children.start, children.stop)
                scores = (
                    self.centres[span] @ query
                    + deviation_weight * self.deviations[span]
                )
                (_, node), *siblings = sorted(zip((-scores).tolist(), children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return up to ``k`` clusters of ``points``, or an empty list if they cannot be split."""
    if k < 2:
        return []
    # Initialize from distinct points so a heavily duplicated vector cannot seed several centres.
    _, distinct_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )
    centres = points[rng.permutation(distinct_indices)[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _assign_clusters(points, centres)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)
