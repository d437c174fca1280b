"""Cross-polytope LSH with multiprobe (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015)."""

from collections.abc import Iterator
from copy import copy

import numpy as np

_ROTATION_ROUNDS = 3
_VECTOR_BATCH_SIZE = 32


class CrossPolytopeHash:
    """Hashes vectors into `tables` hash tables of 2**`bits` buckets each, so that nearby vectors tend to collide.

    Each hash function applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A bucket
    id concatenates as many hashes as needed to fill `bits`. Vectors of any norm are first mapped to the unit sphere by
    inverse stereographic projection, which keeps Euclidean neighbours close. The projection's centre and scale are
    estimated from `sample`.
    """

    def __init__(self, sample: np.ndarray, tables: int, bits: int, seed: int):
        self.tables, self.bits = tables, bits
        self._centre = np.median(sample, axis=0)
        self._radius = np.median(np.linalg.norm(sample - self._centre, axis=1)) or 1.0
        hash_bits = sample.shape[1].bit_length() + 1
        self._hash_bits = [
            min(hash_bits, bits - used_bits) for used_bits in range(0, bits, hash_bits)
        ]
        shape = (
            len(self._hash_bits),
            _ROTATION_ROUNDS,
            2 ** (hash_bits - 1),
            1,
            tables,
        )
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def first_tables(self, tables: int) -> "CrossPolytopeHash":
        """Return a copy that uses only the first `tables` hash tables."""
        truncated = copy(self)
        truncated.tables, truncated._signs = tables, self._signs[..., :tables]
        return truncated

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ids of the `probes` nearest buckets, indexed by vector and table.

        The vector's own bucket comes first. Bucket ids are unique across tables.
        """
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        return np.concatenate(
            [
                self._nearest(vectors[start : start + _VECTOR_BATCH_SIZE], probes)
                for start in starts
            ]
        )

    def shares_met(
        self, queries: np.ndarray, vectors: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return the mean fraction of `vectors` that a query collides with, by number of tables and probes.

        Entry [t - 1, p - 1] is for t tables with p probes each. A vector counts once per table in which it collides.
        """
        vector_buckets = np.sort(self.buckets(vectors), axis=None)
        query_buckets = self.buckets(queries, probes)
        collisions = np.searchsorted(
            vector_buckets, query_buckets, "right"
        ) - np.searchsorted(vector_buckets, query_buckets, "left")
        return collisions.mean(axis=0).cumsum(axis=0).cumsum(axis=1) / len(vectors)

    def _nearest(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        buckets = np.broadcast_to(
            np.arange(self.tables)[:, None], (len(vectors), self.tables, 1)
        )
        scores = np.zeros(buckets.shape, np.float32)
        for coordinates in self._rotated(vectors):
            axes, axis_scores = _top_k(
                np.concatenate([coordinates, -coordinates], axis=2), probes
            )
            candidates = (
                buckets[..., None] * 2 * coordinates.shape[2] + axes[:, :, None]
            )
            candidate_scores = scores[..., None] + axis_scores[:, :, None]
            top_indices, scores = _top_k(
                candidate_scores.reshape(*candidate_scores.shape[:2], -1), probes
            )
            buckets = np.take_along_axis(
                candidates.reshape(*candidates.shape[:2], -1), top_indices, axis=2
            )
        return buckets

    def _rotated(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rotated coordinates used by each hash function, indexed by vector and table."""
        scaled = (vectors - self._centre) / self._radius
        squared_norms = (scaled**2).sum(axis=1, keepdims=True)
        projected = np.zeros((self._signs.shape[2], len(vectors), 1), np.float32)
        projected[: vectors.shape[1] + 1, :, 0] = (
            np.hstack([2 * scaled, squared_norms - 1]) / (squared_norms + 1)
        ).T
        for bits, signs_by_round in zip(self._hash_bits, self._signs, strict=True):
            rotated = projected
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield rotated[: 2 ** (bits - 1)].transpose(1, 2, 0)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(values)
    result = values * len(values) ** -0.5
    buffer = np.empty_like(result, order="C")
    result = np.ascontiguousarray(result)
    for level in range(size.bit_length() - 1):
        inputs = result.reshape(2**level, 2, -1)
        outputs = buffer.reshape(2**level, 2, -1)
        np.add(inputs[:, 0], inputs[:, 1], out=outputs[:, 0])
        np.subtract(inputs[:, 0], inputs[:, 1], out=outputs[:, 1])
        result, buffer = buffer, result
    return result


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the `k` largest entries along the last axis, in descending order."""
    indices = (
        values.argmax(axis=2, keepdims=True)
        if k == 1
        else np.argsort(-values, kind="stable")[..., :k]
    )
    return indices, np.take_along_axis(values, indices, axis=2)
