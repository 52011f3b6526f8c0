"""Words and word n-grams of whole batches of text, found without a Python step per word.

Where they are compared by a 64-bit hash, two given ones are confused with a chance of about 2**-64.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned

from tracklake.llm.arrays import RaggedArray, concat_ranges, lengths_to_offsets

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Arbitrary hashes for the marks before and after a text.
BEGIN = 0x243F6A8885A308D3
END = 0x13198A2E03707344

_SPACE, _LETTER, _PUNCTUATION = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
_BYTE_KINDS[list(string.punctuation.encode())] = _PUNCTUATION


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values: the last step of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs between ASCII white space, and the bounds of each text's words among them."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(filled),
        lengths_to_offsets(filled)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ],
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """A hash of each run between ASCII white space, with A to Z in lower case."""
    text = RaggedArray.of_texts(pc.ascii_lower(texts))
    return _hash_runs(text, np.minimum(_BYTE_KINDS, _LETTER)[text.values])


def token_hashes(texts: pa.Array) -> RaggedArray:
    """A hash of each word and of each run of punctuation, with case kept."""
    text = RaggedArray.of_texts(texts)
    return _hash_runs(text, _BYTE_KINDS[text.values])


def add_boundary_markers(
    tokens: RaggedArray, before: Sequence[int], after: Sequence[int]
) -> RaggedArray:
    """Each row between the given marks."""
    bounds = lengths_to_offsets(tokens.lengths + len(before) + len(after))
    values = np.empty(bounds[-1], tokens.values.dtype)
    is_token = np.ones(bounds[-1], bool)
    for marks, starts in ((before, bounds[:-1]), (after, bounds[1:] - len(after))):
        for step, mark in enumerate(marks):
            values[starts + step], is_token[starts + step] = mark, False
    values[is_token] = tokens.values
    return RaggedArray(values, bounds)


def ngram_hashes(hashes: np.ndarray, order: int) -> np.ndarray:
    """The hash of the n-gram that ends at each token. It is meaningless where too few tokens precede."""
    grams = hashes.copy()
    for back in range(1, order):
        earlier = hashes[:-back]
        grams[back:] ^= (earlier << back) | (earlier >> (64 - back))
    return grams


def ngram_hash(tokens: Sequence[str]) -> Column:
    """What :func:`ngram_hashes` gives for token hashes that lie in columns."""
    gram = col(tokens[-1])
    for back, token in enumerate(reversed(tokens[:-1]), 1):
        gram = gram.bitwiseXOR(
            shiftleft(token, back).bitwiseOR(shiftrightunsigned(token, 64 - back))
        )
    return gram


class WordCache:
    """Applies a costly function to distinct words only, and remembers its results for the first that it meets.

    Frequent words are met early, so a bounded memory spares most of the work. Results never depend on it.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)
        # The remembered words' hashes in ascending order, and where each word lies.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.string())
        letters = RaggedArray.of_texts(distinct)
        hashes = _hash_spans(letters.values, letters.bounds[:-1], letters.lengths)
        by_hash = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[by_hash])

        is_known = slots < len(self._hashes)
        candidates = self._words.take(self._places[slots[is_known]])
        is_known[is_known] = pc.equal(
            candidates, distinct.take(by_hash[is_known])
        ).to_numpy(zero_copy_only=False)
        new = by_hash[~is_known]
        computed = self._compute(distinct.take(new))
        results = pa.concat_arrays(
            [self._results.take(self._places[slots[is_known]]), computed]
        )
        result_of = np.empty(len(distinct), np.int32)
        result_of[np.concatenate([by_hash[is_known], new])] = np.arange(len(distinct))

        if len(kept := new[: self._capacity - len(self._words)]):
            gaps = slots[~is_known][: len(kept)]
            self._hashes = np.insert(self._hashes, gaps, hashes[kept])
            self._places = np.insert(
                self._places, gaps, len(self._words) + np.arange(len(kept))
            )
            self._words = pa.concat_arrays([self._words, distinct.take(kept)])
            self._results = pa.concat_arrays([self._results, computed[: len(kept)]])
        return results.take(result_of[coded.indices.to_numpy()])


def _hash_runs(text: RaggedArray, kinds: np.ndarray) -> RaggedArray:
    """Hash the runs of bytes of one kind other than space."""
    is_cut = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=is_cut[1:-1])
    is_cut[text.bounds] = True
    cuts = np.flatnonzero(is_cut)
    runs = np.flatnonzero(kinds[cuts[:-1]])
    starts = cuts[runs]
    lengths = cuts[runs + 1] - cuts[runs]
    return RaggedArray(
        _hash_spans(text.values, starts, lengths), np.searchsorted(starts, text.bounds)
    )


def _hash_spans(
    letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash stretches of bytes, eight at a time."""
    eight_from = np.ndarray(
        len(letters) + 1, "<u8", np.append(letters, np.zeros(8, np.uint8)), strides=(1,)
    )

    def chunk_hashes(positions: np.ndarray, left: np.ndarray) -> np.ndarray:
        chunks = eight_from[positions] << (8 * np.maximum(8 - left, 0)).view(np.uint64)
        return mix64(chunks + left.view(np.uint64) * GOLDEN_GAMMA)

    hashes = chunk_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    skipped = RaggedArray.of_lengths(
        8 * concat_ranges(np.ones_like(further), further), further
    )
    owners = long[skipped.owners]
    chunks = chunk_hashes(
        starts[owners] + skipped.values, lengths[owners] - skipped.values
    )
    hashes[long] += skipped.sums(chunks, np.uint64)
    return hashes
