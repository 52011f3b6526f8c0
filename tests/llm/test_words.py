import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import words_of
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.subwords import (
    BYTE_BPE,
    MULTILINGUAL_RANKS,
    read_pieces,
    text_encoder,
    resolve_vocabulary_path,
    word_encoder,
)
from tracklake.llm.words import WordCache, token_hashes, word_hashes

FRAGMENTS = [
    *"aB1é🌙.,!<|>' \n\t\r\x00\x1c\x85  　",
    "'s",
    "'re",
    "  ",
    "\n\n",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=12,
)


def tokens_of(text: str | None) -> list[str]:
    return re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(
    ("hashes_of", "split"), [(word_hashes, words_of), (token_hashes, tokens_of)]
)
@given(texts=TEXTS)
@settings(deadline=None, derandomize=True)
def test_hashes_are_equal_iff_words_are_equal(hashes_of, split, texts):
    hashes = hashes_of(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word for text in texts for word in split(text)]
    assert hashes.lengths.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize("file", [BYTE_BPE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(file):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(file))
    encode = text_encoder(resolve_vocabulary_path(file))

    @given(TEXTS)
    @example(["ends blank\n\n", "next"])
    @settings(deadline=None, derandomize=True, max_examples=500)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected

    assert_matches_tokenizer()


def test_word_encoding_round_trips_regardless_of_word_length():
    path = resolve_vocabulary_path(MULTILINGUAL_RANKS)
    texts = ["It's\tÉTÉ\n\n🌙 ", None, "\xa0" * 1_100_000 + "x", "a" * 200_000]
    pieces = read_pieces(path)
    encoded = word_encoder(path)(pa.array(texts)).to_lists().to_pylist()
    decoded = [
        b"".join(pieces[token_id] for token_id in ids).decode() for ids in encoded
    ]
    assert decoded == ["".join(f" {word}" for word in words_of(text)) for text in texts]


def test_word_cache_returns_all_results_when_full():
    cache = WordCache(pc.utf8_length, capacity=2)
    for words in (["a", "bb", "ccc", "a"], ["dddd", "ccc", "bb"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            len(word) for word in words
        ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    matches = BloomFilter.of(keys.where("id < 10000"), "key", 10_000).may_hold(
        keys.toArrow()["key"].to_numpy()
    )
    assert matches[:10_000].all() and np.mean(matches[10_000:]) < 0.01
