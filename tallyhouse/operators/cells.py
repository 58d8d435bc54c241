"""A two-level Voronoi cell index on the unit sphere, with similarity bounds for pruning cells.

Each vector is assigned to its nearest region, then to the nearest cell in that region. With as many
regions as cells per region, assignment among ``n`` cells takes about ``2 * sqrt(n)`` comparisons.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

# Limits each vector-by-region similarity matrix to tens of MB.
_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class CellIndex:
    """Region and cell centroids. Region ``r`` contains the cells ``bounds[r]:bounds[r + 1]``."""

    regions: np.ndarray
    centres: np.ndarray
    bounds: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray) -> Self:
        """Build one cell per distinct unit vector in ``sample``, centring regions on a subset."""
        centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
        regions = centroids[: math.isqrt(len(centroids))]
        used_regions, region_ids = np.unique(
            _nearest_centroids(centroids, regions), return_inverse=True
        )
        offsets = np.cumsum([0, *np.bincount(region_ids)])
        return cls(
            regions[used_regions],
            centroids[np.argsort(region_ids, kind="stable")],
            offsets,
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that each unit vector is assigned to."""
        region_ids = _nearest_centroids(vectors, self.regions)
        cell_ids = np.empty(len(vectors), np.int32)
        for region in np.unique(region_ids):
            start, stop = self.bounds[region : region + 2]
            in_region = region_ids == region
            cell_ids[in_region] = start + _nearest_centroids(
                vectors[in_region], self.centres[start:stop]
            )
        return cell_ids

    def open_regions(self, vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a vector-by-region mask of where similarity may exceed the vector's threshold."""
        return _similarity_upper_bounds(vectors, self.regions) > thresholds[:, None]

    def to_visit(self, vectors: np.ndarray, thresholds: np.ndarray) -> list[np.ndarray]:
        """Return each vector's cells to probe: those where similarity may exceed its threshold."""
        query_ids, cell_ids = [], []
        for region, should_probe in enumerate(self.open_regions(vectors, thresholds).T):
            start, stop = self.bounds[region : region + 2]
            region_query_ids = np.flatnonzero(should_probe)
            upper_bounds = _similarity_upper_bounds(
                vectors[region_query_ids], self.centres[start:stop]
            )
            rows, cells = np.nonzero(upper_bounds > thresholds[region_query_ids, None])
            query_ids.append(region_query_ids[rows])
            cell_ids.append(start + cells)
        query_ids = np.concatenate(query_ids)
        cell_ids = np.concatenate(cell_ids)
        end_offsets = np.cumsum(np.bincount(query_ids, minlength=len(vectors)))
        return np.split(
            cell_ids[np.argsort(query_ids, kind="stable")], end_offsets[:-1]
        )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_BATCH_SIZE, len(vectors), _BATCH_SIZE))
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _similarity_upper_bounds(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return an upper bound on each vector's similarity to any member of each centroid's cell.

    Members of another cell lie beyond the hyperplane halfway between that cell's centroid and the
    vector's nearest centroid, so the distance to the hyperplane bounds their similarity.
    """
    similarities = vectors @ centroids.T
    nearest = centroids[similarities.argmax(axis=1)]
    centroid_dist = np.sqrt(np.maximum(2 - 2 * nearest @ centroids.T, 1e-12))
    boundary_dist = np.minimum(
        (similarities.max(axis=1, keepdims=True) - similarities) / centroid_dist, 1
    )
    return np.sqrt(1 - boundary_dist**2)
