"""Task-local b-bit MinHash of word shingles (Li and König, "b-bit minwise hashing", 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb
from typing import TypeVar

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from adtally.llm.tasks import byte_slices, matrix_to_list_array, run_bounds

Pairs = tuple[np.ndarray, np.ndarray]

# A NumPy array or a Spark column.
Counts = TypeVar("Counts")

# Shingles are processed in chunks of this size to bound matrix memory regardless of text length.
_CHUNK_SIZE = 1024

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Shingles that occur in only one set are skipped, so the diagonal is not meaningful. The rest are
    sorted by the first set that contains them, which keeps the number of sets per chunk small.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32), [*map(len, shingle_sets)]
    )[order]
    bounds = run_bounds(shingles[order])
    counts = np.diff(bounds)
    (shared,) = np.nonzero(counts > 1)
    column_index = np.full(len(counts), -1, np.int32)
    column_index[shared[np.argsort(set_ids[bounds[shared]], kind="stable")]] = (
        np.arange(len(shared))
    )
    columns = np.repeat(column_index, counts)
    order = np.argsort(columns)
    set_ids, columns = set_ids[order], columns[order]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start, end in pairwise(
        columns.searchsorted(range(0, len(shared) + _CHUNK_SIZE, _CHUNK_SIZE))
    ):
        chunk_set_ids, rows = np.unique(set_ids[start:end], return_inverse=True)
        incidence = np.zeros((len(chunk_set_ids), _CHUNK_SIZE), np.float32)
        incidence[rows, columns[start:end] % _CHUNK_SIZE] = 1
        intersections[np.ix_(chunk_set_ids, chunk_set_ids)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. The LSH bands and the cut-off for estimated similarity are derived from it: each
    has a false-negative rate of at most ``miss`` for a pair exactly at the threshold, and a much
    lower one for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.minima % 64:
            raise ValueError("threshold must be in (0, 1] and minima a multiple of 64")

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """LSH ``(bands, rows)``: the most rows per band, then fewest bands, satisfying ``miss``."""
        for rows in range(self.minima, 0, -1):
            for bands in range(1, self.minima // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss:
                    return bands, rows
        return self.minima, 1

    def reaches(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def estimate(self, n_mismatches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from the b-bit mismatch count, correcting for chance collisions."""
        return 1 - n_mismatches / self.minima / (1 - 0.5**self.bits)

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate cut-off that a pair at the threshold falls below with probability ``miss``."""
        n = self.minima
        p = (1 - self.threshold) * (1 - 0.5**self.bits)
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return self.estimate(sum(probability < 1 - self.miss for probability in cdf))

    @cached_property
    def _permutations(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=(self.minima, 1), dtype=np.uint32) | 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        A text with fewer than ``shingle_words`` words is one shingle, or none if it has no words.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (hashes ^ (hashes >> 32)) * _MULTIPLIER + word_hashes[
                offset : offset + n_shingles
            ]
        hashes = np.sort(hashes)
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def sign(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute ``n_shingles``, set ``fingerprint``, packed ``signature`` and ``bands`` per text."""
        min_hashes = np.full((len(texts), self.minima), 0xFFFFFFFF, np.uint32)
        sizes, fingerprints = [], []
        for text, text_min_hashes in zip(texts, min_hashes, strict=True):
            shingles = self.shingles(text.as_py())
            sizes.append(len(shingles))
            fingerprints.append(xxh3_128_digest(shingles))
            shingles_32 = shingles.astype(np.uint32)
            for start in range(0, len(shingles_32), _CHUNK_SIZE):
                permuted = self._permutations * shingles_32[start : start + _CHUNK_SIZE]
                np.minimum(text_min_hashes, permuted.min(axis=1), out=text_min_hashes)
        # Multiplicative hashing leaves the low bits correlated; rehash to make them independent.
        rehashed = _splitmix64(
            min_hashes + (np.arange(self.minima, dtype=np.uint64) << 32)
        )
        low_bytes = rehashed.astype(np.uint8)
        packed = np.hstack(
            [np.packbits((low_bytes >> bit) & 1, axis=1) for bit in range(self.bits)]
        )
        bands, rows = self.band_shape
        band_keys = (
            rehashed[:, : bands * rows].reshape(len(texts), bands, rows).sum(axis=2)
        )
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signature": byte_slices(
                packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1]
            ),
            "bands": matrix_to_list_array(band_keys.view(np.int64)),
        }

    def likely_pairs(
        self, signatures: pa.ChunkedArray, bounds: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield candidate row pairs within each tile whose estimated similarity meets the cut-off."""
        packed = np.frombuffer(b"".join(signatures.to_numpy()), np.uint64)
        packed = packed.reshape(len(signatures), self.bits, -1)
        tile_ends = np.repeat(bounds[1:], np.diff(bounds))
        left = np.arange(len(signatures))
        for offset in range(1, np.diff(bounds).max()):
            left = left[left + offset < tile_ends[left]]
            diff_bits = packed.take(left, axis=0) ^ packed.take(left + offset, axis=0)
            n_mismatches = np.bitwise_count(
                np.bitwise_or.reduce(diff_bits, axis=1)
            ).sum(axis=1)
            candidates = left[self.estimate(n_mismatches) >= self.lowest_estimate]
            yield candidates, candidates + offset

    def alike_pairs(
        self, texts: pa.ChunkedArray, bounds: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield row pairs within each tile whose exact Jaccard similarity meets the threshold."""
        for start, end in pairwise(bounds):
            shingle_sets = [self.shingles(text.as_py()) for text in texts[start:end]]
            sizes = np.array([*map(len, shingle_sets)])
            intersections = _intersection_sizes(shingle_sets)
            is_similar = self.reaches(
                intersections, sizes[:, None] + sizes - intersections
            )
            left, right = np.triu(is_similar, 1).nonzero()
            yield start + left, start + right
