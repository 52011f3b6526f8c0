"""Bitmasks that store sets of integers from 0 to 63 in a single long for constant-space aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    getbit,
    lit,
    sequence,
    when,
)

BITS = 64


def bitmask_agg(position: Column | str) -> Column:
    """Aggregate bit positions into a bitmask with only those bits set."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), position))


def set_bits(mask: Column) -> Column:
    """Return an array of the set bit positions, with a fast path for the common single-bit case."""
    positions = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda position: getbit(mask, position) == 1
    )
    return when(
        (mask > 0) & (bit_count(mask) == 1), array(bit_count(mask - 1))
    ).otherwise(positions)
