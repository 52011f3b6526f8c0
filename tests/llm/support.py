"""Helpers for building small test corpora. All words, IDs and labels are synthetic."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import connect
from tracklake.sources.small_tables import create_local_df

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "key row size score copies turn rows weight origin shard words digest ids keep position".split()

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ü ver ung ei tz ach ber".split(),
}


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables, so that some are frequent and most are rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. Trailing columns may be omitted."""
    return create_local_df(spark, rows, DOCUMENT_COLUMNS)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, duplicate rows and a duplicate ID."""
    rng = Random(7)
    duplicate_row = (5, generate_text(rng, 40), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web"),
        (3, " \t\r\n\x0b\x0c", None, None),
        (4, generate_text(rng, 60_000), "aa", "books"),
        duplicate_row,
        duplicate_row,
        (5, generate_text(rng, 30, "bb"), "bb", "web"),
        (None, generate_text(rng, 25), "aa", None),
        (None, None, None, None),
        (-6, "ÉCOLE École x 🌙 \x00 A", "bb", ""),
        (2**63 - 1, "z" * 5000, None, "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def corpus_database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = connect(folder)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    return connection
