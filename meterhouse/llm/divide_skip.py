"""T-occurrence search over the posting lists of one tile.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches" (ICDE 2008).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from meterhouse.llm.tasks import sizes_to_offsets

# Minimum number of short lists a candidate must appear in. Higher values allow longer skips but merge more lists.
SHORT_LIST_HITS = 2

_PROBES_PER_BATCH = 2**15


def merge_skip(
    postings: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value found in at least ``threshold`` of the ascending posting lists."""
    heap = [(values[0], index) for index, values in enumerate(postings) if values]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap)[1])
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # After popping threshold - 1 lists, no value below the new heap minimum can reach the threshold.
            popped += [heappop(heap)[1] for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for index in popped:
            values = postings[index]
            if values[-1] >= target:
                heappush(heap, (values[bisect_left(values, target)], index))


class InvertedIndex:
    """Index that maps each element to the sorted ids of the sets containing it."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self._n_sets = len(sizes)
        self._set_offsets = sizes_to_offsets(sizes)
        self._lists_of_sets = np.unique(elements, return_inverse=True)[1]
        # Store all posting lists in one sorted array, encoding each entry as list_id * n_sets + set_id.
        self._entries = np.sort(
            self._lists_of_sets * self._n_sets
            + np.repeat(np.arange(self._n_sets), sizes)
        )

    def search(self, query_id: int, min_overlap: np.ndarray) -> np.ndarray:
        """Return set ids ``i < len(min_overlap)`` sharing at least ``min_overlap[i]`` elements with the query set."""
        bases = (
            self._lists_of_sets[
                self._set_offsets[query_id] : self._set_offsets[query_id + 1]
            ]
            * self._n_sets
        )
        starts, stops = np.searchsorted(
            self._entries, [bases, bases + len(min_overlap)]
        )
        threshold = int(min_overlap.min())
        n_long = max(threshold - SHORT_LIST_HITS, 0)
        short_lists, long_lists = np.split(
            np.argsort(stops - starts, kind="stable"), [max(len(bases) - n_long, 0)]
        )
        short_lists = short_lists[stops[short_lists] > starts[short_lists]]
        postings = [
            (self._entries[starts[i] : stops[i]] - bases[i]).tolist()
            for i in short_lists
        ]
        candidates, hits = (
            np.array([*merge_skip(postings, threshold - n_long)], np.int64)
            .reshape(-1, 2)
            .T
        )

        while True:
            can_qualify = hits + len(long_lists) >= min_overlap[candidates]
            candidates = candidates[can_qualify]
            hits = hits[can_qualify]
            if not len(candidates) or not len(long_lists):
                return candidates
            probe_lists, long_lists = np.split(
                long_lists, [_PROBES_PER_BATCH // len(candidates) + 1]
            )
            targets = bases[probe_lists, None] + candidates
            hits += (
                self._entries.take(np.searchsorted(self._entries, targets), mode="clip")
                == targets
            ).sum(axis=0)
