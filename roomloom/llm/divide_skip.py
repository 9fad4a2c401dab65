"""T-occurrence search using DivideSkip over the sets within a single task.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches",
ICDE 2008.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# The paper's coefficient for choosing the number of long lists.
_MU = 0.0085


class InvertedLists:
    """Inverted index mapping each element to the sorted IDs of the sets that contain it.

    All posting lists share one sorted array. An entry is its list's *base* plus a set ID, and each
    list ends with the set count as a sentinel, so one binary search can seek any list to any set.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._n_sets = len(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        self._elements, list_ids, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._bases = np.arange(len(self._elements)) * (len(sets) + 1)
        entries = [self._bases[list_ids] + set_ids, self._bases + len(sets)]
        self._entries = np.sort(np.concatenate(entries))

    def _heads(self, bases: np.ndarray, target: int) -> np.ndarray:
        """Return the first set ID at or after ``target`` in each posting list."""
        return self._entries[np.searchsorted(self._entries, bases + target)] - bases

    def search(
        self, query: np.ndarray, min_overlap: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the ID and overlap of each set with at least ``min_overlap`` elements of ``query``.

        Posting lists are split by length. A heap merge of the short lists skips sets that occur in
        too few of them, and the remaining sets are looked up in the long lists. Only sets enabled
        in ``candidate_mask`` are visited; the caller may disable more during iteration.
        """
        positions = np.searchsorted(self._elements, query)
        list_ids = positions[self._elements.take(positions, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self._lengths[list_ids]
        n_long = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(lengths.max()) + 1))
        )
        bases_by_length = self._bases[list_ids[np.argsort(-lengths)]]
        long_bases = bases_by_length[:n_long]
        popped = bases_by_length[n_long:].tolist()
        min_short_overlap = min_overlap - n_long
        heap: list[tuple[int, int]] = []
        target = 0
        while candidate_mask[target:].any():
            target += int(candidate_mask[target:].argmax())
            while heap and heap[0][0] < target:
                popped.append(heappop(heap)[1])
            for entry in zip(
                self._heads(np.array(popped, np.int64), target).tolist(), popped
            ):
                if entry[0] < self._n_sets:
                    heappush(heap, entry)
            if len(heap) < min_short_overlap:
                return
            popped = [heappop(heap)[1] for _ in range(min_short_overlap - 1)]
            if heap[0][0] > target:
                target = heap[0][0]
                continue
            while heap and heap[0][0] == target:
                popped.append(heappop(heap)[1])
            overlap = len(popped) + int(
                np.count_nonzero(self._heads(long_bases, target) == target)
            )
            if overlap >= min_overlap:
                yield target, overlap
            target += 1
