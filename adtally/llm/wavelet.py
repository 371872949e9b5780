"""A wavelet matrix: a sequence of token ids stored as bit planes and queried without decoding.

Plane 0 holds the most significant bit of every symbol. The symbols are then stably sorted by that
bit, plane 1 holds their second bit, and so on. Tracing a position down the planes with rank reads
its symbol, tracing a range counts a symbol's occurrences, and tracing back up with select locates
them. See "The wavelet matrix", Information Systems 47 (2015).

Symbols are frequency ranks rather than raw ids. This needs fewer planes and makes the upper planes
sparse, so they compress well.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from adtally.llm.tasks import lengths_to_offsets

# Symbols are permuted in chunks of this size so that the indices stay in the CPU cache.
_CHUNK_SIZE = 1 << 15


class BitPlane:
    """A rank/select bit vector in little-endian 64-bit words, with at least one padding bit."""

    def __init__(self, content: bytes, length: int) -> None:
        self.words = np.frombuffer(content, "<u8")
        self.length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit plane."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(np.bitwise_count(self.words).sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            (self.words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        indices = prefix_counts.searchsorted(ranks, "right") - 1
        words = self.words[indices] if bit else ~self.words[indices]
        local_ranks = ranks - prefix_counts[indices]
        bit_offsets = np.zeros(len(ranks), np.uint64)
        for step in np.uint64([32, 16, 8, 4, 2, 1]):
            low_mask = (np.uint64(1) << (bit_offsets + step)) - np.uint64(1)
            bit_offsets += step * (np.bitwise_count(words & low_mask) <= local_ranks)
        return 64 * indices + bit_offsets.astype(np.int64)

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions to the next plane, following the given bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield this plane's stable sort as (source chunk, indices within it, destination slice)."""
        bits, write_offsets = self.bits(), [0, self.zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            for bit, mask in enumerate((~bits[chunk], bits[chunk])):
                (indices,) = mask.nonzero()
                yield chunk, indices, slice(
                    write_offsets[bit], write_offsets[bit] + len(indices)
                )
                write_offsets[bit] += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty sequence of token ids. ``alphabet`` holds the distinct ids, most frequent first."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[token_ids], []
        buffer = np.empty_like(symbols)
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            planes.append(BitPlane.of((symbols & (1 << shift)) != 0))
            for chunk, indices, sorted_slice in planes[-1].moves() if shift else ():
                buffer[sorted_slice] = symbols[chunk].take(indices)
            symbols, buffer = buffer, symbols
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode the full sequence to little-endian 32-bit ids by inverting the sorts bottom-up."""
        symbols = (
            self.planes[-1].bits().astype(np.min_scalar_type(len(self.alphabet) - 1))
        )
        buffer = np.empty_like(symbols)
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            symbols[plane.zeros :] |= 1 << shift
            for chunk, indices, sorted_slice in plane.moves():
                buffer[chunk][indices] = symbols[sorted_slice]
            symbols, buffer = buffer, symbols
        return self.alphabet.astype("<u4")[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[symbols]

    def _run(self, token_id: int) -> range:
        """Return the range a token id occupies after the symbols are sorted by all planes."""
        (matches,) = np.nonzero(self.alphabet == token_id)
        if not len(matches):
            return range(0)
        bounds = np.array([0, len(self)])
        for plane, bit in zip(
            self.planes, f"{matches[0]:0{len(self.planes)}b}", strict=True
        ):
            bounds = plane.descend(bounds, bit == "1")
        return range(*bounds)

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token id."""
        return len(self._run(token_id))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        run = self._run(token_id)
        positions = np.arange(run.start, run.stop)
        for plane in reversed(self.planes) if run else ():
            bit = positions[0] >= plane.zeros
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions
