"""T-occurrence search over weighted posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from math import log2
from typing import NamedTuple

import numpy as np

# The paper's cost of a probe relative to a merge step. It only tunes the long/short list split, not the results.
_PROBE_COST = 0.0085

WeightedList = tuple[Sequence[int], int]
Link = tuple[int, int, int | None]


class Entry(NamedTuple):
    """A set of `size` shingles shared by `n_rows` documents. Sets with the same `label` are known to be connected."""

    label: int
    size: int
    n_rows: int
    passages: list[int]
    weights: list[int]


def divide_skip(
    posting_lists: Sequence[WeightedList],
    min_overlaps: np.ndarray,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield (record, overlap) in record order for each candidate whose total list weight meets its minimum overlap.

    The longest lists are set aside while their total weight stays below every candidate's minimum. The short lists
    are merged with a heap, skipping records that cannot qualify, and the remaining records are looked up in the long
    lists by binary search. The caller may clear entries of `candidate_mask` between results.
    """
    record = candidate_mask.find(1)
    if record < 0 or not posting_lists:
        return
    min_weight = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
    short_lists = sorted(posting_lists, key=lambda pair: len(pair[0]))
    max_long_weight = min(
        min_weight - 1, min_weight / (_PROBE_COST * log2(len(short_lists[-1][0])) + 1)
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_weight += short_lists[-1][1]
        long_lists.append(short_lists.pop())
    long_lists.reverse()

    heap = [
        (records[0], list_index) for list_index, (records, _) in enumerate(short_lists)
    ]
    heapify(heap)
    while record >= 0:
        while heap and heap[0][0] < record:
            list_index = heappop(heap)[1]
            records = short_lists[list_index][0]
            if (position := bisect_left(records, record)) < len(records):
                heappush(heap, (records[position], list_index))
        popped, weight = [], 0
        while heap and (
            weight + long_weight < min_weight or heap[0][0] == popped[0][0]
        ):
            popped.append(heappop(heap))
            weight += short_lists[popped[-1][1]][1]
        if weight + long_weight < min_weight:
            return
        pivot = popped[-1][0]
        all_at_pivot = popped[0][0] == pivot
        if all_at_pivot and candidate_mask[pivot]:
            overlap = _probe_long_lists(
                long_lists, pivot, weight + long_weight, int(min_overlaps[pivot])
            )
            if overlap:
                yield pivot, overlap
        record = candidate_mask.find(1, pivot + all_at_pivot)
        for head in popped:
            heappush(heap, head)


def _probe_long_lists(
    posting_lists: Sequence[WeightedList],
    record: int,
    upper_bound: int,
    min_overlap: int,
) -> int:
    """Return `upper_bound` minus the weights of lists missing `record`, or 0 once it falls below `min_overlap`."""
    for records, weight in posting_lists:
        if upper_bound < min_overlap:
            break
        if records[-1] < record or records[bisect_left(records, record)] != record:
            upper_bound -= weight
    return upper_bound if upper_bound >= min_overlap else 0


class BlockIndex:
    """An inverted index over the entries of one block, used for set similarity search.

    A link is a pair of labels and their overlap. Unless `every_link` is set, connected entries share a label, and a
    match with one skips the rest of its component, so a cluster of near-duplicates costs one comparison per set.
    """

    def __init__(self, entries: Sequence[Entry], threshold: Fraction, every_link: bool):
        self._residents = entries
        self._every_link = every_link
        self._share = threshold / (1 + threshold)
        entry_stats = [
            (entry.label, entry.size, sum(entry.weights)) for entry in entries
        ]
        self._labels, self._sizes, self._shared = np.array(
            entry_stats, np.int64
        ).T.copy()
        self._lists: dict[int, list[int]] = defaultdict(list)
        for record, entry in enumerate(entries):
            for passage in entry.passages:
                self._lists[passage].append(record)

    def inner_links(self) -> Iterator[Link]:
        """Yield links within the block. Without `every_link`, yield only (label, smallest connected label, None)."""
        for record, entry in enumerate(self._residents):
            links = self.visit(
                entry._replace(label=int(self._labels[record])), before=record
            )
            if self._every_link:
                yield from links
        labelled_entries = zip(self._residents, self._labels.tolist())
        yield from (
            (entry.label, label, None)
            for entry, label in labelled_entries
            if label != entry.label
        )

    def tallies(
        self, probes: Iterable[Entry], include_inner_links: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield (label, partial count of linked rows) pairs for this block without storing the links."""
        rows_by_label = {entry.label: entry.n_rows for entry in self._residents}
        link_counts = Counter()
        indexed_entries = enumerate(self._residents if include_inner_links else ())
        for before, entry in chain(indexed_entries, zip(repeat(None), probes)):
            if matched_labels := [label for _, label, _ in self.visit(entry, before)]:
                link_counts.update(dict.fromkeys(matched_labels, entry.n_rows))
                yield entry.label, sum(map(rows_by_label.get, matched_labels))
        yield from link_counts.items()

    def visit(self, entry: Entry, before: int | None = None) -> list[Link]:
        """Probe the index with `entry` and return its links, optionally only to records at positions below `before`."""
        posting_lists = [
            (self._lists[key], weight)
            for key, weight in zip(entry.passages, entry.weights)
            if key in self._lists
        ]
        min_overlaps = -(
            -(self._sizes + entry.size)
            * self._share.numerator
            // self._share.denominator
        )
        is_feasible = min_overlaps <= np.minimum(
            self._shared, sum(weight for _, weight in posting_lists)
        )
        candidate_mask = bytearray(len(self._residents))
        is_candidate = np.frombuffer(candidate_mask, bool)
        is_connected = self._labels == entry.label
        is_candidate[:before] = (is_feasible & ~is_connected)[:before]
        links = []
        for record, overlap in divide_skip(posting_lists, min_overlaps, candidate_mask):
            links.append((entry.label, int(self._labels[record]), overlap))
            if not self._every_link:
                is_connected |= self._labels == self._labels[record]
                is_candidate &= ~is_connected
        if links and not self._every_link:
            self._labels[is_connected] = self._labels[is_connected].min()
        return links
