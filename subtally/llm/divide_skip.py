"""T-occurrence search over the posting lists of one block of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from subtally.llm.tokens import offsets_to_text_indices, prefix_sums, sum_per_text

# The paper's coefficient for the cost of a binary search probe relative to a heap operation.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a posting list: the sorted ids of the sets that contain it.

    ``shared_sizes`` holds the number of elements in each set that also occur in another set.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._sets = len(offsets) - 1
        _, self._list_of, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._bounds = prefix_sums(lengths)
        # Concatenate the posting lists into one sorted array so that many can be probed in a single call.
        self._postings = np.sort(
            self._list_of * self._sets + offsets_to_text_indices(offsets)
        )
        self._members = memoryview(self._postings % self._sets)
        self.shared_sizes = sum_per_text(lengths[self._list_of] > 1, offsets)

    def search(
        self, query_id: int, min_overlap: int, eligible_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for eligible sets sharing at least ``min_overlap`` elements with the query set.

        The query's posting lists are split into long and short lists. A match must occur in enough of the short
        lists, so these are merged to generate candidates, and only the candidates are looked up in the long lists.
        The caller may clear flags in ``eligible_mask`` between results.
        """
        list_ids = self._list_of[self._offsets[query_id] : self._offsets[query_id + 1]]
        starts = np.searchsorted(
            self._postings, list_ids * self._sets + eligible_mask.argmax()
        )
        lengths = self._bounds[list_ids + 1] - starts
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return
        num_long_lists = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_base_keys = list_ids[longest_first[:num_long_lists]] * self._sets
        short_indices = longest_first[num_long_lists:]

        ranges = zip(
            starts[short_indices].tolist(), (starts + lengths)[short_indices].tolist()
        )
        cursors = [(self._members[start], start, end) for start, end in ranges]
        for candidate, overlap in self._merge_skip(
            cursors, min_overlap - num_long_lists, eligible_mask
        ):
            probe_keys = long_base_keys + candidate
            found_keys = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            overlap += int(np.count_nonzero(found_keys == probe_keys))
            if overlap >= min_overlap:
                yield candidate, overlap

    def _merge_skip(
        self, heap: list[tuple], min_overlap: int, eligible_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for eligible sets that occur in at least ``min_overlap`` posting lists.

        Each heap entry is a cursor into one list: its current set id, position and end offset.
        """
        set_ids = self._members
        heapify(heap)
        while len(heap) >= min_overlap:
            current_id = heap[0][0]
            target_id = current_id + int(eligible_mask[current_id:].argmax())
            if not eligible_mask[target_id]:
                return
            is_eligible = target_id == current_id
            target_id = max(target_id, current_id + 1)
            popped = []
            while heap and heap[0][0] < target_id:
                popped.append(heappop(heap))
            if is_eligible and len(popped) >= min_overlap:
                yield current_id, len(popped)
            elif is_eligible:
                # Ids below the new heap minimum can occur in at most these min_overlap - 1 lists, so skip them.
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target_id = heap[0][0]
            for _, position, end in popped:
                if (position := bisect_left(set_ids, target_id, position, end)) < end:
                    heappush(heap, (set_ids[position], position, end))
