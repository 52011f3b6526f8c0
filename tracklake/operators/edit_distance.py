"""Exact similarity join for strings within edit distance 2, without comparing all pairs in a group.

If a string is split into three segments, two edits leave at least one intact (Li, Deng, Wang and Feng,
"Pass-Join", 2011), so only strings that share a segment are candidates. However, series such as "Rain
Sounds No. 1234" all share a segment, which skews its bucket. Strings in skewed buckets are instead
joined on their deletion variants (up to two characters removed), which only similar strings share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, levenshtein

from tracklake.operators.joins import fan_out_join, lookup_join
from tracklake.operators.lineage import materialize, materialize_measured

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1

# Possible positions of an intact reference segment in a query: (reference length - query length, segment, shift).
# The first intact segment has at most one edit per segment before it, and likewise after it.
_ALIGNMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff + shift) <= MAX_EDITS - segment
]


def edit_distance_join(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match distinct ``(group, text)`` rows within two edits, returning ``(group, wanted, known, distance)``."""
    probes_df = materialize(
        _explode_segments(query_df, _ALIGNMENTS).withColumnRenamed("text", "wanted")
    )
    index_alignments = [(0, segment, 0) for segment in range(_SEGMENTS)]
    index_df = _explode_segments(reference_df, index_alignments).withColumnRenamed(
        "text", "known"
    )
    buckets_df, metrics = materialize_measured(
        _find_shared_buckets(probes_df, index_df), crowded=count_if("crowded")
    )

    def filter_by_bucket(df: DataFrame, condition: str) -> DataFrame:
        return lookup_join(df, buckets_df.where(condition), ["bucket"], "left_semi")

    candidates_df = fan_out_join(
        filter_by_bucket(probes_df, "NOT crowded"),
        filter_by_bucket(index_df, "NOT crowded"),
        ["bucket", "group"],
    )
    if metrics["crowded"]:
        variant_dfs = [
            _explode_deletion_variants(filter_by_bucket(df, "crowded"), text_col)
            for df, text_col in ((probes_df, "wanted"), (index_df, "known"))
        ]
        candidates_df = candidates_df.union(
            fan_out_join(*variant_dfs, ["bucket", "group"])
        )
    return (
        candidates_df.select(
            "group",
            "wanted",
            "known",
            levenshtein("wanted", "known", MAX_EDITS).alias("distance"),
        )
        .where("distance >= 0")
        .distinct()
    )


def _explode_segments(
    df: DataFrame, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per string and valid alignment, with the aligned segment hashed into ``bucket``."""
    start = f"size * segment DIV {_SEGMENTS}"
    end = f"size * (segment + 1) DIV {_SEGMENTS}"
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    return (
        df.selectExpr(
            "group",
            "text",
            f"inline(array({alignments_sql})) AS (extra, segment, shift)",
        )
        .selectExpr("*", "length(text) + extra AS size")
        .where(f"size >= 0 AND {start} + shift >= 0 AND {end} + shift <= length(text)")
        .selectExpr(
            f"xxhash64(group, size, segment, substr(text, int({start} + shift + 1), int({end} - {start}))) AS bucket",
            "group",
            "text",
        )
    )


def _find_shared_buckets(probes_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return buckets present on both sides, flagged ``crowded`` if candidate pairs outnumber deletion variants."""
    combined_df = probes_df.selectExpr("bucket", "int(NULL) AS size").union(
        index_df.selectExpr("bucket", "length(known)")
    )
    return (
        combined_df.groupBy("bucket")
        .agg(
            count("*").alias("texts"),
            expr("double(count(size)) * count_if(size IS NULL)").alias("pairs"),
            expr("double(max(size))").alias("size"),
        )
        .where("pairs > 0")
        .selectExpr("bucket", "pairs > texts * (1 + size * (size + 1) / 2) AS crowded")
    )


def _explode_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per string and variant with up to two characters deleted, hashing the variant into ``bucket``."""
    variants_df = (
        df.select("group", text_col)
        .distinct()
        .selectExpr("*", f"{text_col} AS rest", "0 AS cut")
    )
    for _ in range(MAX_EDITS):
        # Deletions are applied left to right; a position at the end of the string deletes nothing.
        positions_df = variants_df.selectExpr(
            "* EXCEPT (cut)",
            "explode(sequence(least(cut, length(rest)), length(rest))) AS cut",
        )
        variants_df = positions_df.withColumn(
            "rest", expr("left(rest, cut) || substr(rest, cut + 2)")
        )
    return materialize(
        variants_df.selectExpr(
            "xxhash64(group, rest) AS bucket", "group", text_col
        ).distinct()
    )
