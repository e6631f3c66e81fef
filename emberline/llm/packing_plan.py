"""Plan the bin packing of chunks into sequences using only a histogram of chunk lengths.

Each pattern is repeated as often as the remaining counts allow, which nearly exhausts one of its lengths. The plan's
size therefore depends on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from heapq import nlargest
from itertools import product
from operator import itemgetter
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A sequence layout: ``pieces`` maps chunk length to count, and ``sequences`` is the number of repetitions."""

    pieces: Counter
    sequences: int


class _PackingPhase(NamedTuple):
    """The chunk lengths that may start a sequence, and the maximum number of chunks used to fill its gap exactly."""

    openers: Sequence[int]
    largest_complement: int = 3


class _SumIndex:
    """Subset-sum index for finding one, two or three available chunk lengths that add up to a gap.

    Pair and triple candidates are cached on the first lookup of a gap. Remaining counts only decrease, so exhausted
    entries are evicted permanently. The most even splits come first, saving short chunks for the gaps that need them.
    """

    def __init__(self, remaining: Counter):
        self._stock = remaining
        self._lengths = sorted(remaining)
        self._first_lengths: dict[tuple[int, int], list[int]] = {}

    def combinations(self, gap: int, size: int) -> Iterator[tuple[int, ...]]:
        if size == 1:
            yield from [(gap,)] if self._stock[gap] else []
            return
        if (gap, size) not in self._first_lengths:
            candidates = self._lengths[: bisect_right(self._lengths, gap // size)]
            self._first_lengths[gap, size] = [
                first for first in candidates if size > 2 or self._stock[gap - first]
            ]
        candidates = self._first_lengths[gap, size]
        for idx in reversed(range(len(candidates))):
            first, is_exhausted = candidates[idx], True
            for rest in (
                self.combinations(gap - first, size - 1) if self._stock[first] else ()
            ):
                if self._stock[first] > rest.count(first):
                    is_exhausted = False
                    yield first, *rest
            if is_exhausted:
                del candidates[idx]


def _find_exact_fill(
    length: int,
    max_complement_size: int,
    remaining: Counter,
    index: _SumIndex,
    capacity: int,
) -> Counter | None:
    """Find an exact fill using the fewest chunks of ``length`` and up to ``max_complement_size`` other chunks."""
    for copies in range(1, min(remaining[length], capacity // length) + 1):
        initial_counts = Counter({length: copies})
        gap = capacity - copies * length
        if not gap:
            return initial_counts
        for size in range(1, max_complement_size + 1):
            for complement in index.combinations(gap, size):
                chunk_counts = initial_counts + Counter(complement)
                if chunk_counts[length] <= remaining[length]:
                    return chunk_counts
    return None


def _take_exact_fills(
    phase: _PackingPhase, remaining: Counter, index: _SumIndex, capacity: int
) -> Iterator[PackingPattern]:
    """Yield exact fills and subtract them from ``remaining``, filling gaps with single chunks, then pairs, then triples."""
    for max_complement_size, length in product(
        range(1, phase.largest_complement + 1), phase.openers
    ):
        while chunk_counts := _find_exact_fill(
            length, max_complement_size, remaining, index, capacity
        ):
            num_sequences = min(
                remaining[chunk_length] // copies
                for chunk_length, copies in chunk_counts.items()
            )
            remaining.subtract(
                {
                    chunk_length: copies * num_sequences
                    for chunk_length, copies in chunk_counts.items()
                }
            )
            yield PackingPattern(chunk_counts, num_sequences)


def _pack_best_fit(
    start_lengths: Container[int], remaining: Counter, capacity: int
) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing. Only lengths in ``start_lengths`` may start a new sequence."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []
    for length in sorted(remaining, reverse=True):
        while num_remaining := remaining[length]:
            idx = bisect_left(patterns_by_gap, length, key=itemgetter(0))
            is_new = idx == len(patterns_by_gap)
            if is_new and length not in start_lengths:
                break
            gap, (chunk_counts, num_sequences) = (
                (capacity, PackingPattern(Counter(), num_remaining))
                if is_new
                else patterns_by_gap.pop(idx)
            )
            copies = min(gap // length, num_remaining)
            num_filled = min(num_sequences, num_remaining // copies)
            remaining[length] -= num_filled * copies
            if num_filled < num_sequences and not is_new:
                patterns_by_gap.insert(
                    idx, (gap, PackingPattern(chunk_counts, num_sequences - num_filled))
                )
            extended_pattern = PackingPattern(
                chunk_counts + Counter({length: copies}), num_filled
            )
            insort(
                patterns_by_gap,
                (gap - copies * length, extended_pattern),
                key=itemgetter(0),
            )
    return [pattern for _, pattern in patterns_by_gap]


def _build_plan(
    remaining: Counter, phases: Sequence[_PackingPhase], capacity: int
) -> list[PackingPattern]:
    index, patterns = _SumIndex(remaining), []
    for phase in phases:
        patterns += _take_exact_fills(phase, remaining, index, capacity)
        patterns += _pack_best_fit(set(phase.openers), remaining, capacity)
    return patterns


def plan_sequences(
    chunk_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack every chunk exactly once, using exact fills first and best fit for the remainder.

    Chunks longer than half the capacity always need one sequence each, so their gaps are filled first. This can exhaust
    the short chunks of a small corpus, or the complements of a heavily duplicated document. Planning is cheap, so it
    also tries limiting long chunks to single-chunk complements and packing the most frequent length next, then returns
    the plan with the fewest sequences.
    """
    lengths = sorted(chunk_counts, reverse=True)
    long_lengths = [length for length in lengths if 2 * length > capacity]
    most_frequent = nlargest(1, lengths, chunk_counts.get)
    strategies = product(
        [_PackingPhase(long_lengths), _PackingPhase(long_lengths, 1)],
        [_PackingPhase([]), _PackingPhase(most_frequent)],
        [_PackingPhase(lengths)],
    )
    plans = (
        _build_plan(Counter(chunk_counts), phases, capacity) for phases in strategies
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))
