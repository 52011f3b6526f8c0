"""Find passages of items in texts within an edit budget, using a q-gram filter followed by banded alignment.

Based on Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length",
2006. An edit affects at most ``q`` of a passage's q-grams, so a match of ``m`` characters with at most ``k`` edits
preserves ``m - q + 1 - k q`` of them, on at most ``k + 1`` adjacent diagonals. Each item is indexed once, and
hits are counted in every such diagonal band. Hits in bands that meet the threshold seed an alignment that extends
in both directions, so a passage is found wherever it starts and ends in its item.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.arrays import RaggedArray, concat_ranges, lengths_to_offsets

_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12
_UNBOUNDED_LENGTH = 2**31 - 1
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Return lowercase code points, collapsing runs of anything but letters, marks and digits to one space."""
    texts = texts.fill_null("")
    code_points = np.frombuffer(
        RaggedArray.of_texts(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    normalized = RaggedArray.of_lengths(
        _build_normalization_table().take(code_points), pc.utf8_length(texts).to_numpy()
    )
    follows_word = np.concatenate([[False], normalized.values != _SPACE])
    is_word = follows_word[1:].copy()
    follows_word[normalized.bounds] = False
    return normalized.where(is_word | follows_word[:-1])


def edit_budget(lengths: np.ndarray, error_rate: float, q: int) -> np.ndarray:
    """Return the edits that ``error_rate`` allows for each passage length, capped to leave one q-gram intact."""
    return np.minimum(
        np.floor(lengths * error_rate + 1e-9).astype(np.int64), lengths // q - 1
    )


class PassageIndex:
    """A positional q-gram index over normalized items, each at least ``q`` characters long.

    A passage is a whole item, or any substring with at least ``passage_length`` characters or ``passage_words``
    whole words. A passage of twice ``passage_length`` has a half with no higher error rate, and is found through it.
    """

    def __init__(
        self,
        items: RaggedArray,
        error_rate: float,
        q: int,
        passage_length: int = _UNBOUNDED_LENGTH,
        passage_words: int = _UNBOUNDED_LENGTH,
    ):
        self.items = items
        self.error_rate = error_rate
        self.q = q
        self.longest = min(int(items.lengths.max()), 2 * passage_length - 1)
        self.shortest_from = np.maximum(
            _min_passage_lengths(items, passage_length, passage_words), q
        ).astype(np.int32)
        self.shortest = np.minimum.reduceat(self.shortest_from, items.bounds[:-1])
        self.budgets = edit_budget(
            np.minimum(items.lengths, self.longest), error_rate, q
        )
        lengths = np.arange(self.longest + 1)
        intact_qgrams = lengths - q + 1 - q * edit_budget(lengths, error_rate, q)
        self.needed = np.minimum.accumulate(intact_qgrams[::-1])[::-1][self.shortest]

        starts = concat_ranges(items.bounds[:-1], items.lengths - q + 1)
        self.slot_bits = min(len(starts).bit_length() + 5, 24)
        slots = self._slots(items.values)[starts]
        starts_by_slot = starts[np.argsort(slots, kind="stable")]
        self.slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.is_filled = self.slot_bounds[1:] > self.slot_bounds[:-1]
        # Adding a text position to an entry gives the item id in the high 32 bits and the diagonal in the low 32.
        self.entries = (
            (items.owners[starts_by_slot] << 32) + len(items.values) - starts_by_slot
        )

    def matches(
        self, texts: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of matching text ids, item ids and edit counts. Pairs may repeat; use the minimum count."""
        for seeds in self._seeds(texts):
            candidates = np.hstack(
                [
                    batch[:, self._is_promising(texts, batch)]
                    for batch in _batch_seeds(seeds)
                ]
            )
            for batch in _batch_seeds(candidates):
                edits = self._fewest_edits(texts, batch)
                text_ids, _, item_ids, _ = batch[:, edits < _UNBOUNDED_LENGTH]
                yield text_ids, item_ids, edits[edits < _UNBOUNDED_LENGTH]

    def _slots(self, letters: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add false positive hits."""
        count = max(len(letters) - self.q + 1, 0)
        hashes = np.zeros(count, np.uint32)
        for offset in range(self.q):
            hashes += letters[offset : offset + count]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _seeds(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield seeds: the first hit of each consecutive run in a band that meets the hit threshold.

        Each column holds a text id, text position, item id and item position.
        """
        slots = self._slots(texts.values)
        positions = np.flatnonzero(self.is_filled.take(slots))
        slots = slots[positions]
        slot_starts = self.slot_bounds.take(slots)
        counts = self.slot_bounds.take(slots + 1) - slot_starts

        # Expand hits one text chunk at a time. Chunks overlap by the longest possible match.
        hit_offsets = lengths_to_offsets(counts)
        chunk_bounds = np.unique(
            np.searchsorted(
                hit_offsets,
                [*range(0, hit_offsets[-1], _HITS_AT_ONCE), hit_offsets[-1]],
            )
        )
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + 3 * self.longest)
            )
            text_positions = np.repeat(positions[chunk], counts[chunk])
            hits = (
                self.entries[concat_ranges(slot_starts[chunk], counts[chunk])]
                + text_positions
            )
            selected = self._in_full_bands(hits)
            text_positions, hits = text_positions[selected], hits[selected]
            item_ids, item_positions = hits >> 32, text_positions + len(
                self.items.values
            ) - (hits & 0xFFFFFFFF)
            text_ids = np.searchsorted(texts.bounds[1:], text_positions, side="right")
            is_run_start = (text_positions == texts.bounds[text_ids]) | (
                item_positions == self.items.bounds[item_ids]
            )
            is_run_start |= (
                texts.values[text_positions - 1]
                != self.items.values[item_positions - 1]
            )
            if is_run_start.any():
                yield np.stack(
                    [
                        values[is_run_start]
                        for values in (
                            text_ids,
                            text_positions,
                            item_ids,
                            item_positions,
                        )
                    ]
                )

    def _in_full_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return the indices of hits in any band that meets the minimum hit count for its item."""
        order = np.argsort(hits)
        hits = hits[order]
        item_ids = hits >> 32
        band_ends = hits + self.budgets[item_ids]
        last_required = np.arange(len(hits)) + self.needed[item_ids] - 1
        meets_threshold = (last_required < len(hits)) & (
            hits.take(last_required, mode="clip") <= band_ends
        )
        return order[
            hits <= np.maximum.accumulate(np.where(meets_threshold, band_ends, -1))
        ]

    def _is_promising(self, texts: RaggedArray, seeds: np.ndarray) -> np.ndarray:
        """Prefilter seeds with a short alignment that rejects most random hits but keeps a seed of every match.

        A match has fewer edits than segments of ``q`` characters. Six or more segments can be split into groups of
        three and four, one of which also has fewer edits than segments and therefore contains a hit.
        """
        lengths = sum(self._reaches(texts, seeds, 4 * self.q, 3))
        edits = np.add.outer(range(4), range(4))[:, :, None]
        has_group = (
            (edits >= 2) & (edits <= 3) & (lengths >= (edits + 1) * self.q)
        ).any(axis=(0, 1))
        return has_group | (self.shortest[seeds[2]] < 6 * self.q)

    def _fewest_edits(self, texts: RaggedArray, seeds: np.ndarray) -> np.ndarray:
        """Return the minimum edits of any within-budget passage through each seed, or ``_UNBOUNDED_LENGTH``."""
        budget = int(self.budgets.max())
        left_lengths, right_lengths = self._reaches(texts, seeds, self.longest, budget)
        lengths = left_lengths + right_lengths
        edits = np.add.outer(range(budget + 1), range(budget + 1))[:, :, None]
        allowed_edits = edit_budget(
            np.arange(2 * self.longest + 1), self.error_rate, self.q
        )
        is_match = (lengths >= self.shortest_from[seeds[3] - left_lengths]) & (
            edits <= allowed_edits[lengths]
        )
        return np.where(is_match, edits.astype(np.int32), _UNBOUNDED_LENGTH).min(
            axis=(0, 1)
        )

    def _reaches(
        self, texts: RaggedArray, seeds: np.ndarray, length: int, budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the aligned item lengths left and right of each seed, with axes (left edits, right edits, seed)."""
        text_ids, text_positions, item_ids, item_positions = seeds
        extensions = []
        for backwards in (True, False):
            item_chars, available = _read(
                self.items, item_ids, item_positions, length, backwards
            )
            text_chars, _ = _read(
                texts, text_ids, text_positions, length + budget, backwards
            )
            extensions.append(
                np.minimum(
                    _aligned_lengths(item_chars, text_chars, budget), available
                ).astype(np.int32)
            )
        return extensions[0][:, None], extensions[1][None]


def _min_passage_lengths(items: RaggedArray, length: int, min_words: int) -> np.ndarray:
    """Return the shortest passage length starting at each character, or ``_UNBOUNDED_LENGTH`` if there is none."""
    is_word = items.values != _SPACE
    positions = np.arange(len(items.values))
    is_boundary = np.diff(is_word, prepend=False, append=False)
    is_boundary[items.bounds] = True
    word_starts = np.flatnonzero(is_boundary[:-1] & is_word)
    word_ends = np.flatnonzero(is_boundary[1:] & is_word) + 1
    last_word = np.searchsorted(word_starts, positions) + min_words - 1
    min_lengths = np.minimum(
        np.append(word_ends, _UNBOUNDED_LENGTH).take(last_word, mode="clip")
        - positions,
        length,
    )
    min_lengths[
        positions + min_lengths > np.repeat(items.bounds[1:], items.lengths)
    ] = _UNBOUNDED_LENGTH
    min_lengths[items.bounds[:-1]] = np.minimum(
        min_lengths[items.bounds[:-1]], items.lengths
    )
    return min_lengths


def _batch_seeds(seeds: np.ndarray) -> Iterator[np.ndarray]:
    return (
        seeds[:, start : start + _ALIGNMENT_BATCH_SIZE]
        for start in range(0, seeds.shape[1], _ALIGNMENT_BATCH_SIZE)
    )


def _read(
    rows: RaggedArray,
    row_ids: np.ndarray,
    starts: np.ndarray,
    length: int,
    backwards: bool,
) -> tuple[np.ndarray, ...]:
    """Return a zero-padded column of characters from or before each start, and the count available in its row."""
    offsets = np.arange(length)[:, None]
    available = (
        starts - rows.bounds[row_ids]
        if backwards
        else rows.bounds[row_ids + 1] - starts
    )
    return (
        rows.values.take(
            starts - 1 - offsets if backwards else starts + offsets, mode="clip"
        )
        * (offsets < available),
        available,
    )


def _aligned_lengths(
    letters: np.ndarray, text_chars: np.ndarray, budget: int
) -> np.ndarray:
    """Count each column's leading ``letters`` that align to a prefix of ``text_chars``, for 0 to ``budget`` edits."""
    band_width = 2 * budget + 1
    dtype = np.min_scalar_type(len(letters) + 2 * budget + 1)
    text_chars = np.pad(text_chars, ((budget, 0), (0, 0)))
    edits = np.arange(budget + 1, dtype=dtype)[:, None]
    costs = np.abs(np.arange(-budget, budget + 1)).astype(dtype)[:, None]
    lengths = np.zeros((budget + 1, letters.shape[1]), dtype)
    for row, letter in enumerate(letters):
        next_costs = costs + (text_chars[row : row + band_width] != letter)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        for gap in (1 << bit for bit in range(budget.bit_length())):
            np.minimum(next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:])
        costs = next_costs
        within_budget = next_costs.min(axis=0) <= edits
        if not within_budget.any():
            break
        lengths += within_budget
    return lengths


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)
