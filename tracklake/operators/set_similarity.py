"""Exact Jaccard set similarity join with prefix filtering.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008. Under a
global item ordering, two similar sets must share an item in their prefixes. Rare items sort
first, so high-frequency items rarely generate candidate pairs.
Sets are kept as one row per item throughout and are never collected.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tracklake.operators.joins import fan_out_join, lookup_join, with_group_stats
from tracklake.operators.lineage import materialize

# Items are ordered only by class: first by floor(log2(frequency)), then by one of this many hash buckets.
CLASSES_PER_MAGNITUDE = 4096


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return similar pairs ``set_a < set_b`` with their ``shared`` item count and ``jaccard``, given ``(set_id, item)`` rows.

    Identical sets are deduplicated to one representative for comparison, then expanded again at the end.
    """
    members = materialize(members.distinct())
    sets = _with_representative(members, min_size)
    representatives = sets.where("set_id = stand_in").select("set_id", "size")
    items = materialize(lookup_join(members, representatives, ["set_id"]))
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(items, threshold), items, threshold
    )
    identical_pairs = sets.where("set_id = stand_in AND copies > 1").selectExpr(
        "set_id AS one", "set_id AS other", "size AS shared", "1D AS jaccard"
    )

    set_mapping = sets.select("stand_in", "set_id")
    left_expanded = materialize(
        fan_out_join(
            materialize(similar_pairs.union(identical_pairs)),
            set_mapping.toDF("one", "set_a"),
            ["one"],
        )
    )
    return (
        fan_out_join(left_expanded, set_mapping.toDF("other", "set_b"), ["other"])
        .where("one != other OR set_a < set_b")
        .selectExpr(
            "least(set_a, set_b) AS set_a",
            "greatest(set_a, set_b) AS set_b",
            "shared",
            "jaccard",
        )
    )


def _with_representative(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set of at least ``min_size`` items with its ``size`` and the minimum id sharing its 192-bit fingerprint."""
    fingerprint = [
        expr(f"bit_xor(xxhash64({seed}, item))").alias(f"print_{seed}")
        for seed in range(3)
    ]
    sets = (
        members.groupBy("set_id")
        .agg(count("*").alias("size"), *fingerprint)
        .where(f"size >= {min_size}")
    )
    return with_group_stats(
        materialize(sets), sets.columns[1:], stand_in=F.min("set_id"), copies=count("*")
    )


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that share a prefix item and have enough remaining items to reach the threshold."""
    item_class = f"floor(log2(sets)) * {CLASSES_PER_MAGNITUDE} + pmod(hash(item), {CLASSES_PER_MAGNITUDE})"
    shared_items = with_group_stats(items, ["item"], sets=count("*")).where("sets > 1")
    classified_items = materialize(
        shared_items.selectExpr("set_id", "size", "item", f"{item_class} AS class")
    )
    remaining_counts = (
        classified_items.groupBy("set_id", "class")
        .count()
        .selectExpr(
            "set_id",
            "class",
            "sum(count) OVER (PARTITION BY set_id ORDER BY class DESC) AS remaining",
        )
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefixes = materialize(
        classified_items.join(remaining_counts, ["set_id", "class"])
        .where(f"remaining * {denominator} >= size * {numerator}")
        .select("item", "set_id", "size", "remaining")
    )
    index_prefixes = prefixes.where(
        f"remaining * {denominator + numerator} >= size * {2 * numerator}"
    )
    return (
        fan_out_join(
            index_prefixes.toDF("item", "one", "one_size", "one_remaining"),
            prefixes.toDF("item", "other", "other_size", "other_remaining"),
            ["item"],
        )
        .where("one_size < other_size OR (one_size = other_size AND one < other)")
        .where(
            f"least(one_remaining, other_remaining) * {denominator + numerator} >= (one_size + other_size) * {numerator}"
        )
        .selectExpr("one", "other", "one_size + other_size AS sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count the shared items of each candidate pair, and keep the pairs that reach the threshold."""
    probes = fan_out_join(
        materialize(candidates), items.selectExpr("set_id AS one", "item"), ["one"]
    )
    return (
        lookup_join(
            probes, items.selectExpr("set_id AS other", "item"), ["other", "item"]
        )
        .groupBy("one", "other", "sizes")
        .agg(count("*").alias("shared"))
        .where(
            f"shared * {threshold.denominator} >= (sizes - shared) * {threshold.numerator}"
        )
        .selectExpr("one", "other", "shared", "shared / (sizes - shared) AS jaccard")
    )
