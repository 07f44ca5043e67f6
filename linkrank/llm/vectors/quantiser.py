"""An inverted index with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass, replace

import numpy as np

from linkrank.llm.vectors.matrices import unit_rows

KMEANS_ITERATIONS = 8
BATCH_ROWS = 1024
CALIBRATION_ROWS = 2048
MAX_HELD_OUT_SHARE = 0.25
# Upper bound on the rounding error in the distance to a list boundary.
RADIUS_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the IVF-PQ index.

    Attributes:
        sample_rows: maximum number of vectors collected for training. All vectors are then indexed.
        rows_per_centroid: minimum number of sample rows per list, which caps the number of lists.
        subspaces, codewords: a residual is encoded as one of ``codewords`` codes per subspace.
        recall: target fraction of links to find, including for rows outside the training sample.
            At 1, every list that could contain a link is probed, so none is missed.
        audit_rows: number of additional vectors compared with all rows to measure recall.
    """

    sample_rows: int = 16_384
    rows_per_centroid: int = 8
    subspaces: int = 16
    codewords: int = 32
    recall: float = 0.99
    audit_rows: int = 1024

    def __post_init__(self) -> None:
        sizes = (
            self.sample_rows,
            self.rows_per_centroid,
            self.subspaces,
            self.codewords,
        )
        if (
            min(*sizes, self.audit_rows) < 1
            or self.codewords > 256
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                f"needs positive sizes, up to 256 codewords, recall up to 1: {self}"
            )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = (points**2).sum(axis=-1)[..., :, None] + (centroids**2).sum(axis=-1)[
        ..., None, :
    ]
    return np.maximum(sq_norms - 2 * points @ centroids.swapaxes(-1, -2), 0)


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // BATCH_ROWS + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:count]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _split_subvectors(residuals: np.ndarray, n_subspaces: int) -> np.ndarray:
    """Split rows into subvectors, with axes (subspace, row, component)."""
    shape = (len(residuals), n_subspaces, residuals.shape[1] // n_subspaces)
    return np.ascontiguousarray(residuals.reshape(shape).swapaxes(0, 1))


@dataclass(frozen=True)
class Quantiser:
    """A fitted IVF-PQ index for unit vectors.

    Attributes:
        centroids: one per inverted list. A vector is assigned to the nearest, its ``home`` list.
        codebooks: the codewords of each subspace, used to encode residuals (vector minus centroid).
        reach: the probe radius. A vector probes each list whose boundary with its assigned list is
            within this distance. This adapts to the data: a vector in a dense cluster probes all
            lists that cover the cluster.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    reach: float

    @property
    def width(self) -> int:
        """The index dimension, a multiple of the number of subspaces."""
        return self.centroids.shape[1]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the inverted list that each vector is assigned to."""
        return _assign_nearest_centroids(vectors, self.centroids)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and quantisation error (distance to its reconstruction)."""
        subvectors = _split_subvectors(
            vectors - self.centroids[list_ids], len(self.codebooks)
        )
        codes = np.array(
            [
                _assign_nearest_centroids(*pair)
                for pair in zip(subvectors, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((subvectors - decoded) ** 2).sum(axis=(0, 2))
        )

    def border_distances(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return each vector's distance to the hyperplane separating its list from each list."""
        sq_dists = _squared_distances(vectors, self.centroids)
        margins = sq_dists - np.take_along_axis(sq_dists, list_ids[:, None], axis=1)
        centroid_dists = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return margins / np.maximum(2 * centroid_dists, 1e-6)

    def needed_reaches(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the probe radius needed to find each pair from its lower-numbered list."""
        list_ids = self.homes(vectors)
        other_list_ids = self.homes(others)
        forward = self.border_distances(vectors, list_ids)[:, other_list_ids]
        backward = self.border_distances(others, other_list_ids)[:, list_ids].T
        return np.where(list_ids[:, None] <= other_list_ids, forward, backward)

    def coded_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric distances from a list's encoded members (rows) to queries (columns).

        Distances from each query to all codewords are precomputed, so a pair costs one table lookup
        per subspace.
        """
        subvectors = _split_subvectors(
            queries - self.centroids[list_id], len(self.codebooks)
        ).astype(np.float32)
        lookup_tables = _squared_distances(
            self.codebooks.astype(np.float32), subvectors
        )
        sq_dists = np.zeros((len(codes), len(queries)), np.float32)
        for table, subspace_codes in zip(lookup_tables, codes.T):
            sq_dists += table[subspace_codes]
        return np.sqrt(sq_dists)


def link_radius(min_cosine: float) -> float:
    """Return the maximum distance between linked unit vectors.

    This also bounds their distance to any list boundary that separates them.
    """
    return math.sqrt(2 - 2 * min_cosine) + RADIUS_TOLERANCE


def _sufficient_reach(
    quantiser: Quantiser,
    sample: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray,
    min_cosine: float,
    recall: float,
) -> float:
    """Return the probe radius that meets ``recall`` for the sample rows at ``indices``.

    The target applies both to their real links and to synthetic neighbours at the threshold.
    """
    list_ids = quantiser.homes(sample)
    query_indices = np.resize(indices, CALIBRATION_ROWS)
    queries = sample[query_indices]
    boundary_dists = quantiser.border_distances(queries, list_ids[query_indices])

    radius = 0.0
    for offset in offsets:
        offset = offset - queries * (offset * queries).sum(axis=1, keepdims=True)
        offset /= np.maximum(np.linalg.norm(offset, axis=1, keepdims=True), 1e-12)
        synthetic_list_ids = quantiser.homes(
            unit_rows(min_cosine * queries + np.sqrt(1 - min_cosine**2) * offset)
        )
        radius = max(
            radius,
            np.quantile(
                boundary_dists[np.arange(len(queries)), synthetic_list_ids], recall
            ),
        )

    list_count = len(quantiser.centroids)
    batches = np.array_split(queries, len(queries) * len(sample) // 2**21 + 1)
    link_masks = (mask for batch in batches for mask in batch @ sample.T >= min_cosine)
    link_counts = np.array(
        [np.bincount(list_ids[mask], minlength=list_count) for mask in link_masks]
    )
    link_counts[np.arange(len(queries)), list_ids[query_indices]] -= 1
    if (link_counts > 0).any():
        observed_radius = np.quantile(
            boundary_dists,
            recall,
            weights=link_counts.clip(min=0),
            method="inverted_cdf",
        )
        radius = max(radius, observed_radius)
    return float(radius) + RADIUS_TOLERANCE


def fit_quantiser(
    sample: np.ndarray, list_count: int, min_cosine: float, settings: IndexSettings
) -> Quantiser:
    """Fit centroids and codebooks on a sample of unit vectors and calibrate the probe radius.

    Centroids are biased towards their training rows, so those rows lie farther from list boundaries
    than unseen rows, especially in high dimensions. Some rows are therefore held out from centroid
    training to represent unseen data, and the radius must meet the target recall on both sets.

    Synthetic neighbours are generated in random directions and along differences of held-out rows.
    The latter matter because real embeddings have low intrinsic dimension: both their neighbours
    and the lists lie along the same few directions.
    """
    rng = np.random.default_rng(0)
    list_count = max(min(list_count, len(sample) // settings.rows_per_centroid), 1)
    held_out_count = min(CALIBRATION_ROWS, int(len(sample) * MAX_HELD_OUT_SHARE))
    held_out_indices, train_indices = np.split(
        rng.permutation(len(sample)), [held_out_count]
    )
    centroids = _fit_kmeans(sample[train_indices], list_count, rng)
    residuals = _split_subvectors(
        sample - centroids[_assign_nearest_centroids(sample, centroids)],
        settings.subspaces,
    )
    codebooks = np.array(
        [_fit_kmeans(subvectors, settings.codewords, rng) for subvectors in residuals]
    )
    quantiser = Quantiser(centroids, codebooks, reach=0.0)
    if settings.recall == 1:
        return replace(quantiser, reach=link_radius(min_cosine))
    calibration_indices = held_out_indices if len(held_out_indices) else train_indices
    left, right = sample[rng.choice(calibration_indices, (2, CALIBRATION_ROWS))]
    offsets = np.array([rng.normal(size=left.shape) * sample.any(axis=0), left - right])
    radius = max(
        _sufficient_reach(
            quantiser, sample, indices, offsets, min_cosine, settings.recall
        )
        for indices in (held_out_indices, train_indices)
        if len(indices)
    )
    return replace(quantiser, reach=radius)
