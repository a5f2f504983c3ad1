"""Inverted multi-index (Babenko and Lempitsky, "The inverted multi-index") quantisation and exact reranking.

Each half of a vector is quantised by its own codebook, and a *cell* is a pair of centroids. Similarity is
the inner product, so a query's distance to a cell is the sum of its negated inner products with the two centroids.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from loglocus.llm.arrays import ranges

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second subvectors. Cell ``i * len(second) + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Self:
        """Run k-means on each half of the sample vectors; a half with few distinct values gets fewer centroids."""
        return cls(
            *(
                _fit_kmeans(subvectors, num_centroids)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.first) * len(self.second)

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by ascending summed distance. The heap holds only the frontier, one pair per row reached."""
        subspaces = zip(
            (self.first, self.second), np.array_split(query, 2), strict=True
        )
        distances = [-(centroids @ subvector) for centroids, subvector in subspaces]
        rows, columns = (
            np.argsort(values, kind="stable").tolist() for values in distances
        )
        row_distances, column_distances = (
            np.sort(values).tolist() for values in distances
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def probe(self, query: np.ndarray, cell_sizes: list[int], budget: int) -> list[int]:
        """Return the nearest non-empty cells, stopping once they contain at least ``budget`` entries in total."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                if (budget := budget - cell_sizes[cell]) <= 0:
                    break
        return cells


def rerank(
    query_vectors: np.ndarray,
    entries: tuple[np.ndarray, np.ndarray],
    probes: Iterable[tuple[np.ndarray | slice, slice]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, entry indices and scores of each query's top ``k`` entries.

    ``entries`` is ``(ids, vectors)``. Each probe pairs query indices with an entry slice. Ties go to the smaller id.
    """
    entry_ids, entry_vectors = entries
    products = np.full((len(query_vectors), len(entry_ids)), -np.inf)
    for query_rows, entry_slice in probes:
        products[query_rows, entry_slice] = (
            query_vectors[query_rows] @ entry_vectors[entry_slice].T
        )
    kth = max(len(entry_ids) - k, 0)
    # Matrix products can round identical pairs differently, so rescore all in or near the top k in a fixed order.
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(entry_vectors, axis=1).max()
    )
    cutoffs = np.maximum(
        np.partition(products, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    query_indices, entry_indices = np.divmod(
        np.flatnonzero(products >= cutoffs[:, None]), len(entry_ids)
    )
    scores = np.zeros(len(query_indices))
    for query_values, entry_values in zip(
        query_vectors.T, entry_vectors.T, strict=True
    ):
        scores += query_values[query_indices] * entry_values[entry_indices]
    top_k = np.lexsort((entry_ids[entry_indices], -scores, query_indices))[
        ranges(0, np.bincount(query_indices)) < k
    ]
    return query_indices[top_k], entry_indices[top_k], scores[top_k]


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
