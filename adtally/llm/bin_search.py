"""Bin packing for a bounded pool of lengths: best-fit decreasing plus swap-based local search.

The search increases the sum of squared bin loads, as does any swap that moves tokens from a bin to
one at least as full. This concentrates free space in a few bins, until some of them are empty.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
PieceSubset = tuple[int, ...]


class _BinSizeIndex:
    """Bin ids indexed by size, with a bitset of the sizes present for single-step range lookups."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._stocked = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._stocked |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._stocked ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))

    def smallest_from(self, size: int) -> int | None:
        upper_bits = self._stocked >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def largest_up_to(self, size: int) -> int:
        return (self._stocked & ((2 << size) - 1)).bit_length() - 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin with enough free space."""
    bins, free_space_index = [], _BinSizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = free_space_index.smallest_from(length)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = free_space_index.latest(free_space)
            free_space_index.remove(free_space, bin_id)
        bins[bin_id].append(length)
        free_space_index.add(free_space - length, bin_id)
    return bins


def _subsets_by_length(lengths: Bin) -> dict[int, PieceSubset]:
    """Return a bin's one- and two-piece subsets, keyed by total length (one subset per length)."""
    counts = Counter(lengths)
    subsets = {a + b: (a, b) for a, b in combinations(counts, 2)}
    subsets |= {2 * a: (a, a) for a, count in counts.items() if count > 1}
    return subsets | {a: (a,) for a in counts}


def _move_pieces(subset: PieceSubset, source: Bin, target: Bin) -> None:
    for length in subset:
        source.remove(length)
        target.append(length)


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Swap pieces between each underfull bin, fullest first, and emptier ones. True if any move."""
    heap = sorted(
        (-sum(pieces), i) for i, pieces in enumerate(bins) if 0 < sum(pieces) < capacity
    )
    subset_index = _BinSizeIndex()
    subsets_by_bin = {}
    improved = False

    def add_to_index(bin_id: int) -> None:
        subsets_by_bin[bin_id] = _subsets_by_length(bins[bin_id])
        for size in subsets_by_bin[bin_id]:
            subset_index.add(size, bin_id)

    def pop_from_index(bin_id: int) -> dict[int, PieceSubset]:
        for size in subsets_by_bin[bin_id]:
            subset_index.remove(size, bin_id)
        return subsets_by_bin.pop(bin_id)

    for _, bin_id in heap:
        add_to_index(bin_id)
    while heap:
        neg_load, target = heappop(heap)
        if target not in subsets_by_bin or sum(bins[target]) != -neg_load:
            continue
        target_subsets = pop_from_index(target)
        while free_space := capacity - sum(bins[target]):
            # Swapping out the empty subset is a one-way move.
            target_subsets[0] = ()
            gain, out_size = max(
                (subset_index.largest_up_to(size + free_space) - size, size)
                for size in target_subsets
            )
            if gain <= 0:
                break
            source = subset_index.latest(out_size + gain)
            _move_pieces(
                pop_from_index(source)[out_size + gain], bins[source], bins[target]
            )
            _move_pieces(target_subsets[out_size], bins[target], bins[source])
            if bins[source]:
                add_to_index(source)
                heappush(heap, (-sum(bins[source]), source))
            target_subsets, improved = _subsets_by_length(bins[target]), True
    return improved


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap up to two pieces each way until no swap improves the packing, dropping emptied bins."""
    while _run_swap_pass(bins, capacity):
        bins = [pieces for pieces in bins if pieces]
    return bins
