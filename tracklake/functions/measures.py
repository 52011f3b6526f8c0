"""Column expressions for counts, scores and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_multiply, when

INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
MS_PER_MINUTE = 60_000


def whole_number(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null for fractions, separators and overflow.

    The regex check is needed because the cast alone would also ignore control characters.
    """
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def dual_score(
    playcount: Column | str = "playcount", popularity: Column | str = "popularity"
) -> Column:
    """Multiply chart play count by catalog popularity, returning null on 64-bit overflow."""
    return try_multiply(playcount, popularity)


def minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes, rounding half away from zero to two decimal places."""
    return F.round(milliseconds / MS_PER_MINUTE, 2)


def exact_sum(column: Column) -> Column:
    """Sum 64-bit integers into a ``decimal(38,0)`` to avoid overflow."""
    return F.sum(column.cast("decimal(28,0)"))
