"""Mix sources to target weights with Sainte-Laguë apportionment, using only built-in Spark functions.

The word budget is split into equal-sized blocks, which are apportioned first to sources by target, then to
the shards of each source by size. Each shard treats its documents as a circular buffer in seeded order and
samples its quota as a contiguous range of blocks from a seeded offset, wrapping around as often as needed.
The sample counts of any two words in a shard therefore differ by at most one.

Only tables with one row per source or per shard are ranked in full; a large source just has more shards.
Duplicate rows are pre-aggregated per task and shuffled in chunks, so no shard receives every copy of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tracklake.llm.corpus import WORD_PATTERN, row_key, wrap_rows
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize, self_cleaning

BLOCK_WORDS = 1024
SHARD_DOCUMENTS = 4096
CHUNK_ROWS = 1024
# The block size shrinks until the smallest target spans this many blocks, limiting rounding error to about 1%.
MIN_BLOCKS_PER_SOURCE = 100


@self_cleaning
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = BLOCK_WORDS,
    shard_documents: int = SHARD_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row to sample for a mix whose budget is ``budget_share`` of the total word count.

    ``weights`` has a ``weight`` per ``source``. Null is treated as a regular source, and sources without a
    positive weight are not sampled. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed to the other sources by weight.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words in sampled
    blocks, including repeats) and ``copies`` (how often the middle word is sampled, for mixing whole documents).
    ``taken`` equals ``copies * size`` except in the two documents per shard where the sampled range starts and ends.
    Null or empty texts have size 0 and are never sampled. Duplicate rows count as separate documents. The result
    is deterministic for the same rows and seed.
    """
    keyed_df = docs.select(
        _mix_key().alias("key"), "doc_id", "source", _word_count().alias("size")
    )
    counts_df = keyed_df.groupBy(*keyed_df.columns).agg(count("*").alias("rows"))
    chunks_df = materialize(
        _split_into_chunks(counts_df).selectExpr(
            "*", "struct(source) AS origin", "size * rows AS words"
        )
    )
    quotas_df = materialize(
        _compute_source_quotas(
            chunks_df, weights, budget_share, max_repeats, block_words
        )
    )
    shuffle_hash = xxhash64("key", "bundle", lit(seed))
    sharded_df = lookup_join(chunks_df, quotas_df, ["origin"]).withColumns(
        {
            "draw": shuffle_hash,
            "shard": pmod(
                F.hash(shuffle_hash), ceil(col("documents") / shard_documents)
            ),
        }
    )

    shard_quotas_df = sharded_df.groupBy("origin", "shard").agg(
        F.sum("words").alias("ring"), F.max("quota").alias("quota")
    )
    shard_quotas_df = apportion(
        shard_quotas_df, ["origin"], "shard", votes="ring", house="quota"
    ).drop("quota")

    shard_window = Window.partitionBy("origin", "shard").orderBy(
        "draw", "key", "bundle"
    )
    first_block = pmod(
        xxhash64("origin", "shard", lit(seed)), expr("greatest(ring div block, 1)")
    )
    ranges_df = (
        sharded_df.withColumn(
            "offset", F.sum("words").over(shard_window) - col("words")
        )
        # Force a sort-merge join: if broadcast, a source's chunks would all explode in the task that ranked its shards.
        .join(shard_quotas_df.hint("merge"), ["origin", "shard"])
        .withColumn("run_start", first_block * col("block"))
        .withColumn(
            "run_end", expr(f"run_start + least(seats * block, {max_repeats} * ring)")
        )
        .withColumn("turn", expr("explode(sequence(0, rows - 1))"))
        .withColumn("offset", expr("offset + turn * size"))
    )
    return ranges_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _count_covered_words("offset", "size").alias("taken"),
        _count_covered_words("offset + size div 2", "least(size, 1)")
        .cast("int")
        .alias("copies"),
        "key",
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the full rows of ``docs``, each repeated by the ``copies`` that :func:`mix_sources` assigns it.

    Copies are split evenly among rows with the same id, source and text; an arbitrary one supplies the remainder.
    """
    mix_by_key = mix_sources(docs, weights, **options).groupBy("key")
    copy_counts_df = mix_by_key.agg(
        expr("sum(copies) div count(*) AS each"),
        expr("sum(copies) % count(*) AS left_over"),
    )

    def join_copy_counts(count_col: str) -> DataFrame:
        counts_df = copy_counts_df.select("key", col(count_col).alias("rows")).where(
            "rows > 0"
        )
        return lookup_join(wrap_rows(docs, _mix_key()), counts_df, ["key"])

    remainder_df = (
        _split_into_chunks(join_copy_counts("left_over").dropDuplicates(["key"]))
        .repartition("key", "bundle")
        .drop("bundle")
    )
    repeated_df = (
        join_copy_counts("each")
        .unionByName(remainder_df)
        .selectExpr("row", "explode(sequence(1, rows))")
    )
    return repeated_df.select("row.*")


def apportion(
    parties_df: DataFrame,
    district_cols: Sequence[str],
    party_col: str,
    votes: str,
    house: str,
) -> DataFrame:
    """Add each party's ``seats`` out of its district's ``house`` total, using the quotients ``votes / (2 s + 1)``.

    Ties go to the smaller party key. With ``n`` parties, the last winning quotient corresponds to an exact
    proportional split of between ``house - n / 2`` and ``house + n / 2`` seats. Seats below that range are
    guaranteed and those above it unreachable, so only about ``2 n`` quotients are ranked for any house size.
    """
    district_window = Window.partitionBy(*district_cols)
    vote_share = coalesce(
        try_divide(col(votes), F.sum(votes).over(district_window)), lit(0.0)
    )
    margin = count("*").over(district_window) / 2 + 1
    bounds_df = parties_df.withColumns(
        {
            "_safe": floor(vote_share * greatest(col(house) - margin, lit(0)) + 0.5),
            "_most": floor(vote_share * (col(house) + margin) + 0.5),
        }
    ).withColumn("_open", col(house) - F.sum("_safe").over(district_window))

    # Each party also gets a row for its last guaranteed seat, with a null quotient, so it stays in the result.
    candidates_df = bounds_df.withColumn("_seat", explode(sequence("_safe", "_most")))
    quotient = when(col("_seat") > col("_safe"), col(votes) / (2 * col("_seat") - 1))
    rank = row_number().over(
        district_window.orderBy(quotient.desc_nulls_last(), party_col)
    )
    return (
        candidates_df.withColumn("_place", rank)
        .where("_seat = _safe OR _place <= _open")
        .groupBy(*parties_df.columns)
        .agg(F.max("_seat").alias("seats"))
    )


def _compute_source_quotas(
    chunks_df: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    block_words: int,
) -> DataFrame:
    """Return each source's size, capped target, ``block`` size and ``quota`` of blocks."""
    weights_by_source = weights.where("weight > 0").groupBy(
        struct("source").alias("origin")
    )
    sources_df = (
        chunks_df.groupBy("origin")
        .agg(F.sum("words").alias("source_size"), F.sum("rows").alias("documents"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("cap", expr(f"if(weight IS NULL, 0, source_size * {max_repeats})"))
    )
    # Water-filling: sources reach their caps in this order. Assuming any prefix is capped and splitting the
    # remaining budget by weight gives a lower bound on the true level, and the largest such bound is exact.
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(col("cap") / col("weight"), "origin")
    capped_words = F.sum("cap").over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    uncapped_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    min_target = F.min(nullif("target", lit(0.0))).over(global_window)
    block_size = greatest(
        least(floor(min_target / MIN_BLOCKS_PER_SOURCE), lit(block_words)), lit(1)
    )
    targets_df = (
        sources_df.withColumn(
            "level",
            (F.sum("source_size").over(global_window) * budget_share - capped_words)
            / uncapped_weight,
        )
        .withColumn(
            "target",
            least(
                col("cap").cast("double"),
                F.max("level").over(global_window) * col("weight"),
            ),
        )
        .withColumn("block", block_size)
        .withColumn(
            "house",
            F.round(F.sum("target").over(global_window) / col("block")).cast("bigint"),
        )
        .select("origin", "source_size", "documents", "target", "block", "house")
    )
    return (
        apportion(targets_df, [], "origin", "target", "house")
        .withColumnRenamed("seats", "quota")
        .drop("house")
    )


def _split_into_chunks(counts_df: DataFrame) -> DataFrame:
    """Split each ``rows`` count into chunks of at most ``CHUNK_ROWS``, indexed by ``bundle``."""
    chunks_df = counts_df.withColumn(
        "bundle", expr(f"explode(sequence(0, (rows - 1) div {CHUNK_ROWS}))")
    )
    return chunks_df.withColumn(
        "rows", expr(f"least(rows - bundle * {CHUNK_ROWS}, {CHUNK_ROWS})")
    )


def _count_covered_words(offset: str, length: str) -> Column:
    """Count the words of a span that fall in the shard's sampled range, including repeats from wraparound."""

    def count_before(position: str) -> str:
        relative_offset = f"{position} % greatest(ring, 1) - ({offset})"
        return f"(({position} div greatest(ring, 1)) * {length} + least(greatest({relative_offset}, 0), {length}))"

    return expr(f"{count_before('run_end')} - {count_before('run_start')}")


def _mix_key() -> Column:
    return row_key("source", "text")


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
