"""Subword tokenization with published vocabularies. Vocabulary files must be at the same path on every node."""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.words import WordCache, split_words
from tracklake.operators.workers import per_stage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The byte-level BPE pre-tokenization regex, without the lookahead after whitespace. Single words do not need
# the lookahead, and it exceeds the regex engine's limits on a very long run of non-breaking spaces.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
# UTF-8 lead bytes of all characters that can count as whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 4096


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    if os.path.isabs(name):
        return name
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the full path of {name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_pieces(path: str) -> list[bytes]:
    """Read the subword pieces from a tiktoken rank file, ordered by token id."""
    with open(path, "rb") as rank_file:
        ranked_pieces = sorted(
            (int(rank), base64.b64decode(piece))
            for piece, rank in map(bytes.split, rank_file)
        )
    return [piece for _, piece in ranked_pieces]


@per_stage
def word_encoder(path: str) -> Callable[[pa.Array], RaggedArray]:
    """Build a word-by-word encoder from a rank file. Each word is ASCII-lowercased and prefixed with a space."""
    ranks = {piece: rank for rank, piece in enumerate(read_pieces(path))}
    # Words never contain a newline, so a newline special token can delimit the words encoded in one call.
    encoding = tiktoken.Encoding(
        path,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={"\n": len(ranks)},
    )

    def encode_words(words: pa.Array) -> pa.Array:
        lines = (
            RaggedArray.of_texts(pc.binary_join_element_wise(" ", words, "\n", ""))
            .values.tobytes()
            .decode()
        )
        ids = encoding.encode_to_numpy(lines, allowed_special="all").view(np.int32)
        is_delimiter = ids == len(ranks)
        return (
            RaggedArray(ids, np.append(0, np.flatnonzero(is_delimiter) + 1))
            .where(~is_delimiter)
            .to_lists()
        )

    cache = WordCache(encode_words, _MAX_CACHED_WORDS)

    def encode_texts(texts: pa.Array) -> RaggedArray:
        words, offsets = split_words(pc.ascii_lower(texts))
        ids = RaggedArray.of_lists(cache(words))
        return RaggedArray(ids.values, ids.bounds[offsets])

    return encode_texts


@per_stage
def text_encoder(path: str) -> Callable[[pa.Array], RaggedArray]:
    """Build an encoder that exactly matches the tokenizer in a ``tokenizers`` file, adding no special tokens.

    A byte-level tokenizer pre-tokenizes text into words and punctuation before merging, so texts are split
    at those boundaries and each distinct segment is encoded once. Other tokenizers receive whole texts.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _uses_split_pattern(tokenizer):
        return lambda texts: RaggedArray.of_lists(
            _encode_words(encode, texts.fill_null(""))
        )

    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    cache = WordCache(partial(_encode_words, encode), _MAX_CACHED_WORDS)

    def encode_texts(texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_texts(texts)
        split_offsets = _find_safe_splits(text_bytes, added_tokens)
        ids = RaggedArray.of_lists(
            cache(RaggedArray(text_bytes.values, split_offsets).to_binaries())
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(split_offsets, text_bytes.bounds)]
        )

    return encode_texts


def vocabulary_size(path: str) -> int:
    """Return the highest token id in a ``tokenizers`` file, plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def _uses_split_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
    )


def _find_safe_splits(text_bytes: RaggedArray, added_tokens: list[bytes]) -> np.ndarray:
    """Return byte offsets where the pattern splits regardless of context, avoiding ``added_tokens``.

    The pattern splits before the last whitespace character preceding a word, also after that character
    unless it is a plain space, and between a letter or digit and punctuation.
    """
    whitespace = 1
    word_start = 1
    alphanumeric = 2
    punctuation = 2
    left_flags, right_flags = np.zeros((2, 256), np.uint8)
    left_flags[list(string.whitespace.encode())] = whitespace
    left_flags[list((string.ascii_letters + string.digits).encode())] = alphanumeric
    right_flags[
        list(
            set(range(256))
            - {*_WHITESPACE_LEAD_BYTES, *[token[0] for token in added_tokens]}
        )
    ] = word_start
    right_flags[
        list(set(string.punctuation.encode()).difference(*added_tokens))
    ] |= punctuation

    is_split = np.zeros(len(text_bytes.values) + 1, bool)
    is_split[text_bytes.bounds] = True
    # Ignore byte pairs that span two texts.
    pair_flags = (
        left_flags[text_bytes.values[:-1]] & right_flags[text_bytes.values[1:]]
    ) * ~is_split[1:-1]
    is_split[1:-1] |= (pair_flags > 0) & (text_bytes.values[:-1] != ord(" "))
    is_split[:-2] |= pair_flags == whitespace
    return np.flatnonzero(is_split)


def _encode_words(
    encode: Callable[[list[str]], Iterable[list[int]]], words: pa.Array
) -> pa.Array:
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), _WORDS_PER_CALL):
        id_lists = encode(
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        chunks.append(
            RaggedArray.of_lengths(
                ids, np.fromiter(map(len, id_lists), np.int64)
            ).to_lists()
        )
    return pa.concat_arrays(chunks)
