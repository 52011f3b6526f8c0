"""A Bloom filter built in Spark and probed in Python tasks to drop non-matching rows before a shuffle join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

# Caps the filter at 32 MB. A saturated filter passes more false positives to the join but never changes its result.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 3
_BIT_FIELDS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter in which each key sets a few bits of one 64-bit word. Keys must be well-mixed hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, key_count: int) -> BloomFilter:
        word_count = min(1 << (key_count // _KEYS_PER_WORD).bit_length(), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        by_slot = df.groupBy(expr(f"int({column} & {word_count - 1})").alias("slot"))
        words = np.zeros(word_count, np.int64)
        for batch in (
            by_slot.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow().to_batches()
        ):
            words[batch["slot"].to_numpy()] = batch["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        keys = keys.view(np.int64)
        words = self.words[keys & (len(self.words) - 1)]
        all_set = np.ones(len(keys), np.int64)
        for shift in _BIT_FIELDS:
            all_set &= words >> ((keys >> shift) & 63)
        return all_set.astype(bool)
