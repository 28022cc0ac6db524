"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012), for unit vectors.

Each vector is split into two subvectors with separate codebooks, and a cell is a pair of codewords. The squared
distance to a cell is the sum of both squared subvector distances, so K * K cells can be ranked from 2 * K distances.
"""

from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 8
_DISTANCES_PER_BATCH = 2**21
_CALIBRATION_PAIRS = 5_000


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``reach`` is the search margin beyond a vector's nearest cell, in squared distance."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codewords: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "MultiIndex":
        """Train both codebooks and calibrate ``reach`` to achieve the target ``recall`` on worst-case neighbours.

        Worst-case neighbours have a cosine similarity of exactly ``threshold``. The sample need not contain any:
        they are synthesized by rotating sampled vectors toward other sampled vectors.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(
                _k_means(subvectors, n_codewords, rng)
                for subvectors in _split_subvectors(sample)
            )
        )
        vectors, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        targets = targets + 1e-6 * rng.standard_normal(targets.shape)
        orthogonal = normalize_rows(
            targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * vectors + (1 - threshold**2) ** 0.5 * orthogonal
        margins = index._distances_to_cells(
            vectors, neighbours
        ) - index._distances_to_cells(vectors, vectors)
        return replace(
            index, reach=float(np.quantile(margins, recall, method="higher"))
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, cell) pairs within ``reach``, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, cell distances increase along every row and column of the grid, so the
        next nearest cell is always the first unvisited cell of some row. Each vector's nearest cell is listed first.
        """
        row_dists, col_dists = (
            _squared_distances(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks)
        )
        row_order = row_dists.argsort(axis=1, kind="stable")
        col_order = col_dists.argsort(axis=1, kind="stable")
        row_dists = np.sort(row_dists, axis=1)
        col_dists = np.column_stack(
            [np.sort(col_dists, axis=1), np.full(len(col_dists), np.inf)]
        )
        frontier = row_dists + col_dists[:, :1]
        n_visited = np.zeros(row_dists.shape, np.intp)
        max_dists = frontier[:, 0] + self.reach
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            grid_row = frontier[active, : len(vector_indices) + 1].argmin(axis=1)
            in_range = frontier[active, grid_row] <= max_dists[active]
            active = active[in_range]
            grid_row = grid_row[in_range]
            grid_col = n_visited[active, grid_row]
            vector_indices.append(active)
            cells.append(
                row_order[active, grid_row] * len(self.codebooks[1])
                + col_order[active, grid_col]
            )
            n_visited[active, grid_row] += 1
            frontier[active, grid_row] = (
                row_dists[active, grid_row] + col_dists[active, grid_col + 1]
            )
        return np.concatenate(vector_indices), np.concatenate(cells)

    def _distances_to_cells(
        self, vectors: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each vector to the cell centroid of its corresponding target."""
        centroids = np.hstack(
            [
                codebook[_find_nearest_centroids(subvectors, codebook)]
                for subvectors, codebook in zip(
                    _split_subvectors(targets), self.codebooks
                )
            ]
        )
        return ((vectors - centroids) ** 2).sum(axis=1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``max_clusters`` centroids. k-means++ seeding avoids placing many in one near-duplicate cluster."""
    seeds, min_dists = [], np.ones(len(points))
    while len(seeds) < max_clusters and min_dists.sum() > 1e-12:
        seeds.append(points[rng.choice(len(points), p=min_dists / min_dists.sum())])
        min_dists = np.minimum(min_dists, ((points - seeds[-1]) ** 2).sum(axis=1))
    centroids = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
