"""Inverted file index with product quantization of residuals (IVF-PQ; Jegou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual is split into short
subvectors, and each subvector is encoded as the nearest of up to 256 codewords.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventlake.llm.arrays import lengths_to_offsets, concat_ranges
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SUBSPACE_DIMS = 4
CODE_WORDS = 256
# This many sample rows are enough to train the codebooks and tune the probe count.
TUNING_ROWS = 8192
ITERATIONS = 8
BLOCK_ROWS = 2048


class Quantizer(NamedTuple):
    """An IVF-PQ model: ``centroids`` by list, ``codebooks`` by subspace and codeword, and ``probes`` per query."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    def fit_in(self, vectors: pa.Array) -> np.ndarray:
        return normalize_vectors(vectors, self.centroids.shape[1])

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest lists (assigned list first), PQ code and reconstruction error."""
        list_ids = np.argsort(_squared_distances(unit_vectors, self.centroids), axis=1)[
            :, : self.probes
        ]
        subspaces = _split_subspaces(unit_vectors - self.centroids[list_ids[:, 0]])
        codes = np.stack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.square(errors).sum(axis=(0, 2))),
        )

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances between a list's codes (rows) and unquantized queries (columns) by table lookup."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(queries - self.centroids[list_id]), self.codebooks, codes.T
        ):
            distances += _squared_distances(codebook, subvectors)[subspace_codes]
        return distances


def fit_quantizer(
    sample: pa.Array, num_lists: int, min_cosine: float, recall: float
) -> Quantizer:
    """Train on a randomly ordered sample, tuning the probe count to reach ``recall`` for pairs at ``min_cosine``."""
    most_common_dim = np.bincount(sample.value_lengths()).argmax()
    unit_vectors = normalize_vectors(
        sample, -(-most_common_dim // SUBSPACE_DIMS) * SUBSPACE_DIMS
    )
    centroids = _k_means(unit_vectors, num_lists)
    unit_vectors = unit_vectors[:TUNING_ROWS]
    residuals = unit_vectors - centroids[_nearest_centroids(unit_vectors, centroids)]
    codebooks = np.stack(
        [_k_means(subvectors, CODE_WORDS) for subvectors in _split_subspaces(residuals)]
    )
    return Quantizer(
        centroids,
        codebooks,
        _tune_probe_count(unit_vectors, centroids, min_cosine, recall),
    )


def normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors, then zero-pad or truncate them to ``dim``. Resizing never increases a distance."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(np.square(values), starts)), lengths)
    unit_vectors = np.zeros((len(vectors), dim), np.float32)
    unit_vectors[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, dim))
    ]
    return unit_vectors


def _tune_probe_count(
    unit_vectors: np.ndarray, centroids: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Estimate the probe count by rotating each vector toward another by the threshold angle and ranking its new list."""
    orthogonal = np.roll(unit_vectors, 1, axis=0)
    orthogonal = orthogonal - unit_vectors * (orthogonal * unit_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    rotated_list_ids = _nearest_centroids(
        min_cosine * unit_vectors + np.sqrt(1 - min_cosine**2) * orthogonal, centroids
    )
    distances = _squared_distances(unit_vectors, centroids)
    ranks = (
        distances <= np.take_along_axis(distances, rotated_list_ids[:, None], axis=1)
    ).sum(axis=1)
    return int(np.quantile(ranks, recall, method="higher"))


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    blocks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_DIMS).transpose(1, 0, 2)
