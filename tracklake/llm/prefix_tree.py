"""Set similarity join between two blocks of sets, using a single prefix tree traversal.

Sets are arrays sorted in ascending order. One block is indexed in a compressed trie, so sets with a common prefix
share a path. The traversal tracks the overlap of every probe set in the other block with the current prefix, which
all sets in the subtree share. A probe is pruned as soon as that overlap plus the remaining elements cannot reach
the threshold, and a subtree is skipped when no probes remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tracklake.llm.arrays import RaggedArray


class PrefixTree:
    """A trie over lexicographically sorted sets. A node is a range of sets, split where they first differ."""

    def __init__(self, sets: RaggedArray, members: np.ndarray):
        self.members = np.array(
            sorted(members, key=lambda member: sets[member].astype(">u4").tobytes()),
            np.int64,
        )
        self.paths = [sets[member] for member in self.members]
        self.lengths = sets.lengths[self.members]
        self._shared_with_next = np.array(
            [*map(_common_prefix_length, self.paths, self.paths[1:])], np.int64
        )

    def depth(self, first: int, last: int) -> int:
        """Return the prefix length of the node spanning sets ``first`` through ``last``."""
        return (
            self.lengths[first]
            if last == first
            else self._shared_with_next[first:last].min()
        )

    def children(self, first: int, last: int, depth: int) -> Iterator[tuple[int, int]]:
        ends = (
            first + np.flatnonzero(self._shared_with_next[first:last] == depth)
        ).tolist()
        return zip([first, *[end + 1 for end in ends]], [*ends, last])


def find_similar_sets(
    sets: RaggedArray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
    assigned_elements: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``indexed_ids`` with the higher ``probe_ids`` whose Jaccard similarity reaches ``threshold``.

    A pair is emitted only if its first common element is in ``assigned_elements``, so callers that partition
    the elements among themselves find each pair exactly once.
    """
    sizes = sets.lengths
    # An element that occurs only once counts toward its set's size but never toward an overlap.
    elements, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    filtered_sets = RaggedArray(
        (is_shared.cumsum() - 1)[element_ids], sets.bounds
    ).where(is_shared[element_ids])
    is_assigned = np.isin(elements[is_shared], assigned_elements)
    is_candidate = (
        filtered_sets.lengths * threshold.denominator >= sizes * threshold.numerator
    )
    indexed_ids = indexed_ids[is_candidate[indexed_ids]]
    probe_ids = probe_ids[is_candidate[probe_ids]]
    if not len(indexed_ids) or not len(probe_ids):
        return

    tree = PrefixTree(filtered_sets, indexed_ids)
    bitmaps = _Bitmaps(filtered_sets, probe_ids, len(is_assigned))
    indexed_sizes = sizes[tree.members]
    probe_sizes = sizes[probe_ids]
    stack = [
        (
            0,
            len(indexed_ids) - 1,
            0,
            np.arange(len(probe_ids)),
            np.zeros(len(probe_ids), np.int64),
        )
    ]
    while stack:
        first, last, parent_depth, active, overlaps = stack.pop()
        subtree, depth = slice(first, last + 1), tree.depth(first, last)
        keep = probe_ids[active] > tree.members[subtree].min()
        remaining = tree.lengths[subtree].max() - depth
        if depth > parent_depth:
            edge = tree.paths[first][parent_depth:depth]
            edge_overlaps, first_shared = bitmaps.overlaps(active, edge)
            keep &= (overlaps > 0) | (edge_overlaps == 0) | is_assigned[first_shared]
            overlaps = overlaps + edge_overlaps
            remaining = np.minimum(remaining, bitmaps.count_after(active, edge[-1]))
        # A Jaccard similarity of t requires an overlap of t / (1 + t) times the sum of the two set sizes.
        min_size_sums = probe_sizes[active] + indexed_sizes[subtree].min()
        scaled_max_overlaps = (overlaps + remaining) * (
            threshold.numerator + threshold.denominator
        )
        keep &= scaled_max_overlaps >= min_size_sums * threshold.numerator
        active, overlaps = active[keep], overlaps[keep]
        if len(active) and first == last:
            yield tree.members[first], probe_ids[active]
        elif len(active):
            stack += [
                (*child, depth, active, overlaps)
                for child in tree.children(first, last, depth)
            ]


class _Bitmaps:
    """Sets stored as one bitmap per row, for vectorized intersection with a tree edge."""

    def __init__(self, sets: RaggedArray, members: np.ndarray, element_count: int):
        self._words = np.zeros((len(members), element_count // 64 + 1), np.uint64)
        for row, member in zip(self._words, members):
            columns, bits = _pack_bits(sets[member])
            row[columns] = bits
        counts = np.bitwise_count(self._words).cumsum(axis=1, dtype=np.int32)
        self._in_later_words = counts[:, -1:] - counts

    def overlaps(
        self, rows: np.ndarray, elements: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's intersection size with ``elements`` and the first common element, or 0 if none."""
        columns, bits = _pack_bits(elements)
        intersection = self._words[rows[:, None], columns] & bits
        counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        first_nonzero = (intersection > 0).argmax(axis=1)
        word = intersection[np.arange(len(rows)), first_nonzero]
        return counts, (
            64 * columns[first_nonzero] + np.bitwise_count(~word & (word - 1))
        ) * (counts > 0)

    def count_after(self, rows: np.ndarray, element: int) -> np.ndarray:
        column, bit = divmod(int(element), 64)
        return self._in_later_words[rows, column] + np.bitwise_count(
            self._words[rows, column] >> bit >> 1
        )


def _pack_bits(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ascending elements into 64-bit words, returning the word indices and their bitmasks."""
    columns = elements >> 6
    starts = np.flatnonzero(np.concatenate([[True], columns[1:] != columns[:-1]]))
    return columns[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (elements & 63).astype(np.uint64), starts
    )


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(one), len(other))
    mismatches = np.flatnonzero(one[:min_length] != other[:min_length])
    return mismatches[0] if len(mismatches) else min_length
