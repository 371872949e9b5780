"""Multiprobe cross-polytope LSH, computed locally within a task.

Each vector is pseudo-randomly rotated by three rounds of sign flips and Hadamard transforms, then
hashed to the nearest signed axis. A table's bucket id concatenates several such hashes. See Andoni,
Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance" (2015).
"""

from collections.abc import Iterator
from math import log, sqrt

import numpy as np


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column (power-of-two length)."""
    num_rows = len(columns)
    columns = np.array(columns, order="C") / columns.dtype.type(sqrt(num_rows))
    for level in range(num_rows.bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
    return columns


def _top_candidates(
    scores: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if k >= scores.shape[1]:
        return scores, codes
    if k == 1:
        top_indices = scores.argmax(axis=1, keepdims=True)
    else:
        top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
        codes, top_indices, 1
    )


class CrossPolytopeHash:
    """Hashes unit vectors into ``tables`` independent hash tables of ``2**bits`` buckets each."""

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int = 0) -> None:
        self.dimensions = dimensions
        self.tables = tables
        self.buckets_per_table = 1 << bits
        self._width = 1 << (dimensions - 1).bit_length()
        # The last hash of a table uses fewer axes so that the total bit count is exact.
        full_hashes, remaining_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (tables, len(self._axes), 3, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash of a table, score each signed axis by how likely neighbours hash to it."""
        padded = np.zeros((self._width, len(unit_vectors)), np.float32)
        padded[: self.dimensions] = unit_vectors.T
        for num_axes, sign_flips in zip(self._axes, self._signs[table], strict=True):
            rotated = padded
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            # The argmax over more axes needs a larger projection, so it is more informative.
            yield np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T]) * sqrt(
                log(2 * num_axes)
            )

    def buckets(self, unit_vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return each vector's top ``probes`` buckets per table; its own bucket scores highest.

        Bucket ids are unique across tables, and table 0 has the lowest.
        """
        bucket_ids, num_vectors = [], len(unit_vectors)
        for table in range(self.tables):
            scores = np.zeros((num_vectors, 1))
            codes = np.full((num_vectors, 1), table)
            for vertex_scores in self._closeness(unit_vectors, table):
                num_vertices = vertex_scores.shape[1]
                vertex_ids = np.broadcast_to(
                    np.arange(num_vertices), vertex_scores.shape
                )
                top_scores, top_vertices = _top_candidates(
                    vertex_scores, vertex_ids, probes
                )
                scores = (scores[:, :, None] + top_scores[:, None]).reshape(
                    num_vectors, -1
                )
                codes = (
                    codes[:, :, None] * num_vertices + top_vertices[:, None]
                ).reshape(num_vectors, -1)
                scores, codes = _top_candidates(scores, codes, probes)
            bucket_ids.append(codes)
        return np.hstack(bucket_ids)
