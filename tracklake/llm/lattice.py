"""Subword segmentation lattices, with forward-backward sums over all segmentations.

If two adjacent bytes never occur consecutively in a piece, every segmentation splits between them, so the sum for a
word factorises over the chunks between such boundaries. This breaks up even very long runs of code or encoded data.

A lattice has a node at the start of each chunk and after each of its bytes, and an edge for each matching piece.
Nodes are ordered by their depth in the chunk, so one vectorised operation advances all chunks by a byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tracklake.llm.arrays import RaggedArray, lengths_to_offsets


class PieceTrie:
    """A trie over the reversed pieces of a byte-level vocabulary, which must contain all 256 single bytes."""

    def __init__(self, pieces: Sequence[bytes]):
        if sum(len(piece) == 1 for piece in set(pieces)) != 256:
            raise ValueError("the vocabulary must hold all 256 single bytes")
        self.size = len(pieces)
        self._joins = np.zeros(1 << 16, bool)
        self._joins[
            [left << 8 | right for piece in pieces for left, right in pairwise(piece)]
        ] = True
        # Number states breadth first, so that each state's children are contiguous and sorted by byte.
        suffixes = {
            piece[::-1][:length] for piece in pieces for length in range(len(piece) + 1)
        }
        states = {
            suffix: state
            for state, suffix in enumerate(sorted(suffixes, key=lambda s: (len(s), s)))
        }
        self.pieces = np.full(len(states), -1, np.int32)
        self.pieces[[states[piece[::-1]] for piece in pieces]] = np.arange(len(pieces))
        transitions = np.array(
            [states[suffix[:-1]] << 8 | suffix[-1] for suffix in states if suffix]
        )
        self._has_move = np.zeros(len(states) * 4, np.uint64)
        np.bitwise_or.at(
            self._has_move,
            transitions >> 6,
            np.uint64(1) << (transitions & 63).view(np.uint64),
        )
        self._moves_before = lengths_to_offsets(np.bitwise_count(self._has_move))

    def stretches(self, words: RaggedArray) -> RaggedArray:
        """Split words into chunks wherever a pair of adjacent bytes occurs in no piece."""
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~self._joins[
            words.values[:-1].astype(np.intp) << 8 | words.values[1:]
        ]
        is_boundary[words.bounds] = True
        return RaggedArray(words.values, np.flatnonzero(is_boundary))

    def step(
        self, states: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the states that have a transition on their input byte, and their next states."""
        transitions = states << 8 | input_bytes
        blocks = transitions >> 6
        prefix_bits = self._has_move[blocks] << (63 - (transitions & 63)).view(
            np.uint64
        )
        matched = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        return matched, self._moves_before[blocks[matched]] + np.bitwise_count(
            prefix_bits[matched]
        )


class Lattice:
    """The segmentation lattice for a batch of non-empty words."""

    def __init__(self, words: RaggedArray, trie: PieceTrie):
        chunks = trie.stretches(words)
        longest_first = np.argsort(-chunks.lengths, kind="stable")
        nodes_at_depth = np.bincount(chunks.lengths)[::-1].cumsum()[::-1]
        self._levels = lengths_to_offsets(nodes_at_depth)
        end_nodes = np.empty(len(chunks), np.int64)
        end_nodes[longest_first] = self._levels[
            chunks.lengths[longest_first]
        ] + np.arange(len(chunks))
        self._ends = RaggedArray(
            end_nodes, np.searchsorted(chunks.bounds, words.bounds)
        )

        nodes = np.arange(len(chunks), self._levels[-1])
        depths = np.repeat(np.arange(len(nodes_at_depth)), nodes_at_depth)[nodes]
        ranks = nodes - self._levels[depths]
        starts = chunks.bounds[longest_first]
        states = np.zeros(len(nodes), np.int64)
        in_degrees = np.zeros(self._levels[-1], np.int32)
        edge_batches = []
        while len(nodes):
            matched, states = trie.step(
                states, chunks.values[starts[ranks] + depths - 1]
            )
            nodes = nodes[matched]
            depths = depths[matched] - 1
            ranks = ranks[matched]
            terminal = np.flatnonzero(trie.pieces[states] >= 0)
            targets = nodes[terminal]
            sources = self._levels[depths[terminal]] + ranks[terminal]
            edge_batches.append(
                (targets, in_degrees[targets], sources, trie.pieces[states[terminal]])
            )
            in_degrees[targets] += 1
            active = np.flatnonzero(depths)
            nodes = nodes[active]
            depths = depths[active]
            ranks = ranks[active]
            states = states[active]

        # Edges are sorted by target node.
        self._first_edges = lengths_to_offsets(in_degrees)
        self._sources, self._pieces = np.empty((2, self._first_edges[-1]), np.int64)
        for targets, edge_offsets, sources, pieces in edge_batches:
            edges = self._first_edges[targets] + edge_offsets
            self._sources[edges], self._pieces[edges] = sources, pieces

    def log_likelihoods(self, log_pieces: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood per column of ``log_pieces``, marginalised over all segmentations."""
        return self._ends.sums(self._forward(log_pieces)[self._ends.values])

    def expected_counts(
        self, log_pieces: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each segmentation by its posterior probability."""
        log_alpha = self._forward(log_pieces)
        node_counts = np.zeros(len(log_alpha))
        edge_counts = np.empty(len(self._pieces))
        node_counts[self._ends.values] = word_counts[self._ends.owners]
        targets = RaggedArray(self._pieces, self._first_edges).owners
        edge_probs = np.exp(
            log_alpha[self._sources] + log_pieces[self._pieces] - log_alpha[targets]
        )
        for _, edges in reversed(list(self._by_depth())):
            edge_counts[edges] = node_counts[targets[edges]] * edge_probs[edges]
            node_counts[self._sources[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_pieces))

    def _forward(self, log_pieces: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((self._levels[-1], *log_pieces.shape[1:]))
        for nodes, edges in self._by_depth():
            edge_scores = log_alpha.take(
                self._sources[edges], axis=0
            ) + log_pieces.take(self._pieces[edges], axis=0)
            log_alpha[nodes] = np.logaddexp.reduceat(
                edge_scores, self._first_edges[nodes] - edges.start
            )
        return log_alpha

    def _by_depth(self) -> Iterator[tuple[slice, slice]]:
        """Return slices for the nodes and their incoming edges at each depth, starting from depth 1."""
        nodes = self._levels[1:].tolist()
        edges = self._first_edges[self._levels[1:]].tolist()
        return zip(map(slice, nodes, nodes[1:]), map(slice, edges, edges[1:]))
