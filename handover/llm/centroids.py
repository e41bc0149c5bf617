"""The in-memory part of the vector index: balanced centroids and their search graph.

Vectors are lifted onto the unit sphere with one extra coordinate, which reduces maximum inner
product search to nearest neighbour search (Bachrach et al., 2014).
"""

from dataclasses import dataclass

import numpy as np

MIN_BEAM_WIDTH = 48

_SPLIT_ITERATIONS = 8
_REFINEMENT_ITERATIONS = 3
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Centroids:
    """Unit-norm centroids (`points`), their adjacency lists (`edges`) and the max vector norm."""

    points: np.ndarray
    edges: np.ndarray
    max_norm: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_clusters: int, max_norm: float, degree: int = 16
    ) -> "Centroids":
        """Fit equal-sized clusters and link them with nearest-neighbour and long-range edges."""
        lifted = _lift_to_unit_sphere(sample, max_norm)
        points = np.array(
            _balanced_centroids(lifted, num_clusters, np.random.default_rng(0))
        )
        for _ in range(_REFINEMENT_ITERATIONS):
            np.add.at(points, _find_nearest(lifted, points, 1)[0][:, 0], lifted)
            points = _l2_normalize(points)
        # Nearest-neighbour edges alone never leave a large cluster. Centroids are indexed in
        # bisection order, so steps of 1, 2, 4, ... in both directions cross splits at every level.
        steps = 1 << np.arange((num_clusters - 1).bit_length())
        long_range_edges = (
            np.arange(num_clusters)[:, None] + np.concatenate([steps, -steps])
        ) % num_clusters
        neighbour_edges, _ = _find_nearest(points, points, degree + 1)
        return cls(
            points, np.column_stack([neighbour_edges, long_range_edges]), max_norm
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's `replicas` nearest centroids, nearest first, and an assignment mask.

        A boundary vector is assigned to every candidate within 1 + `slack` times the nearest
        distance. A candidate is pruned if it is closer to an already assigned centroid than to
        the vector, since a query that reaches one of the two is likely to reach both.
        """
        centroid_ids, distances = _find_nearest(
            _lift_to_unit_sphere(vectors, self.max_norm), self.points, replicas
        )
        is_assigned = distances <= (1 + slack) * distances[:, :1]
        for rank in range(1, centroid_ids.shape[1]):
            for closer_rank in range(rank):
                diffs = (
                    self.points[centroid_ids[:, closer_rank]]
                    - self.points[centroid_ids[:, rank]]
                )
                is_occluded = np.linalg.norm(diffs, axis=1) <= distances[:, rank]
                is_assigned[:, rank] &= ~(is_assigned[:, closer_rank] & is_occluded)
        return centroid_ids, is_assigned

    def search(
        self, query: np.ndarray, num_probes: int, beam_width: int = MIN_BEAM_WIDTH
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the `num_probes` nearest centroids by beam search over the graph, nearest first.

        Also returns each distance as a ratio to the nearest. The beam is at least `num_probes` wide
        and is seeded with evenly spaced centroids, so the search is exact if all of them fit in it.
        """
        num_centroids = len(self.points)
        beam_width = min(max(num_probes, beam_width), num_centroids)
        lifted_query = np.append(_l2_normalize(query), 0)
        visited, expanded = np.zeros((2, num_centroids), bool)
        beam, distances = np.empty(0, int), np.empty(0)
        frontier = np.arange(beam_width) * num_centroids // beam_width
        while len(frontier):
            visited[frontier] = True
            beam = np.concatenate([beam, frontier])
            distances = np.concatenate(
                [
                    distances,
                    _inner_product_to_distance(self.points[frontier] @ lifted_query),
                ]
            )
            best = np.lexsort([beam, distances])[:beam_width]
            beam, distances = beam[best], distances[best]
            neighbours = self.edges[beam[~expanded[beam]]].ravel()
            expanded[beam] = True
            frontier = np.unique(neighbours[~visited[neighbours]])
        return beam[:num_probes], distances[:num_probes] / distances[0]


def _balanced_centroids(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively bisect with 2-means, sizing each side in proportion to its cluster count."""
    if num_clusters == 1:
        return [_l2_normalize(vectors.sum(axis=0))]
    split_index = len(vectors) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        vectors = vectors[np.argpartition(vectors @ direction, split_index)]
        direction = vectors[split_index:].mean(axis=0) - vectors[:split_index].mean(
            axis=0
        )
    halves = (vectors[:split_index], num_clusters // 2), (
        vectors[split_index:],
        num_clusters - num_clusters // 2,
    )
    return [
        centroid for half, k in halves for centroid in _balanced_centroids(half, k, rng)
    ]


def _find_nearest(
    vectors: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, len(points))
    indices = np.empty((len(vectors), k), np.int32)
    inner_products = np.empty((len(vectors), k))
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        # Round so that tie-breaking doesn't depend on a row's position in its batch.
        scores = (vectors[batch] @ points.T).round(12)
        for rank in range(k):
            best = np.arange(len(scores)), scores.argmax(axis=1)
            indices[batch, rank], inner_products[batch, rank] = best[1], scores[best]
            scores[best] = -np.inf
    return indices, _inner_product_to_distance(inner_products)


def _inner_product_to_distance(inner_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * inner_products, 1e-12))


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)
