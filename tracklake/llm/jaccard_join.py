"""Group near-duplicate documents using an exact Jaccard self-join on their word shingles.

1. Sort shingles in a global order, with those containing rare words first.
2. Collapse documents with identical sets into one equivalence class, so exact duplicates add no further work.
3. Apply prefix filtering: two similar sets share several shingles within their prefixes (Wang, Li and Feng,
   "Can We Beat the Prefix Filtering?", 2012). Most sets do not share that many with all other sets combined, and
   are never shuffled. For the remaining candidates, each shared prefix shingle is assigned to a cell keyed by the
   minimum id of its sets, so a cluster of near duplicates is compared in a few cells rather than once per shingle.
4. Self-join each cell using a prefix tree, splitting large cells into tiles of bounded size. A pair is counted
   only in the cell of its first shared shingle. Each tile emits a spanning forest and counts, never all pairs.
5. Merge the forests using connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
)

from tracklake.llm.arrays import (
    SPARSE_COLUMNS,
    RaggedArray,
    concat_ranges,
    to_sparse,
    sum_sparse_vectors,
)
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.corpus import KEY_TYPE, row_key, wrap_rows
from tracklake.llm.prefix_tree import find_similar_sets
from tracklake.llm.words import (
    GOLDEN_GAMMA,
    ngram_hashes,
    mix64,
    add_boundary_markers,
    word_hashes,
)
from tracklake.operators.components import connected_components
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize, materialize_measured, self_cleaning
from tracklake.operators.workers import map_batches

# Target shingles per block of a cell. Each set counts as at least _MIN_CELL_LOAD, which also bounds sets per block.
BLOCK_SHINGLES = 1 << 18
_MIN_CELL_LOAD = 256
_SLACK_PER_EXTENSION = 4
_WORD_HASH_BUCKETS = 1 << 21
# A shingle is encoded in 64 bits: a word frequency score in the high bits, followed by its hash.
_FREQUENCY_BITS = 7

Shingler = Callable[[pa.Array], RaggedArray]


@self_cleaning
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link rows whose shingle sets have a Jaccard similarity of at least ``threshold``, and assign group ids.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. A null or blank text has no shingles and is never linked.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the row's connected component, or
    null if all are null), ``n_links`` (the number of other rows directly linked to it), ``is_first`` (whether it
    is the group's representative) and ``key``. Each row is compared on its own text, even if another has the
    same id. Duplicate rows link to each other and have the same ``is_first``.
    """
    if not 0 < threshold <= 1 or not 1 <= shingle_words <= 32:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle have 1 to 32 words"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(row_key("text").alias("key"), "text")
    log_frequencies = docs.sparkSession.sparkContext.broadcast(
        _compute_word_log_frequencies(texts)
    )

    def shingler(batch: pa.Array) -> RaggedArray:
        return _build_shingle_sets(batch, shingle_words, log_frequencies.value)

    summaries = materialize(_summarize_shingle_sets(texts, shingler, min_similarity))
    rows = summaries.selectExpr(
        "key",
        "size",
        "set_id",
        "set_check",
        "struct(isnull(key.doc_id) AS no_id, key) AS own",
    )
    by_set = rows.where("size > 0").groupBy("set_id", "set_check")
    classes = materialize(
        by_set.agg(F.min("own").alias("node"), count("*").alias("copies"))
    )
    candidates = materialize(_find_candidates(summaries))
    members, metrics = materialize_measured(
        _assign_cells(candidates).join(classes, "set_id"), rows=count("*")
    )
    sets = _recompute_shingle_sets(
        texts, shingler, members.select("node.key"), metrics["rows"]
    )
    edges = materialize(
        _join_tiles(_assign_tiles(members, sets, block_shingles), min_similarity)
    )

    roots = connected_components(edges.select("node", "other"))
    link_counts = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    groups = classes.join(roots, "node", "left").join(link_counts, "node", "left")
    return lookup_join(rows, groups, ["set_id", "set_check"], "left").selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(root, node, own).key.doc_id AS component_id",
        "coalesce(copies - 1, 0) + coalesce(linked_rows, 0) AS n_links",
        "coalesce(root, node, own).key = key AS is_first",
        "key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each group from :func:`near_duplicate_groups`.

    Exact duplicate rows are reduced to one, even if they have no words. All other rows without words are kept.
    """
    representative_keys = (
        near_duplicate_groups(docs, **options)
        .where("is_first")
        .select("key")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    representatives = wrap_rows(docs, row_key("text")).join(
        representative_keys, "key", "left_semi"
    )
    return (
        representatives.withColumn("turn", row_number).where("turn = 1").select("row.*")
    )


def _compute_word_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the quantized log corpus frequency of hashed words. Affects only performance, never the result."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                word_hashes(batch["text"]).values.view(np.int64)
                & (_WORD_HASH_BUCKETS - 1),
                1,
            )
        yield to_sparse(counts)

    counts = sum_sparse_vectors(
        map_batches(texts.select("text"), count_words, SPARSE_COLUMNS, sized_by="text"),
        _WORD_HASH_BUCKETS,
    )
    return (
        np.log1p(counts) / np.log(counts.max() + 2) * (1 << _FREQUENCY_BITS)
    ).astype(np.uint8)


def _build_shingle_sets(
    texts: pa.Array, width: int, log_frequencies: np.ndarray
) -> RaggedArray:
    """Return each text's distinct shingles, sorted in the global order."""
    words = word_hashes(texts)
    # Zeros do not affect the hash, so with left padding the last n-gram of a short text covers all its words.
    padded = add_boundary_markers(words, [0] * (width - 1), [])
    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    ends = concat_ranges(padded.bounds[1:] - counts, counts)

    # A shingle is no more frequent than its rarest word, and is rarely shared by chance if mean word frequency is low.
    word_freq = log_frequencies[
        padded.values.view(np.int64) & (_WORD_HASH_BUCKETS - 1)
    ].astype(np.uint16)
    min_freq = word_freq.copy()
    total_freq = word_freq.copy()
    for lag in range(1, width):
        np.minimum(min_freq[lag:], word_freq[:-lag], out=min_freq[lag:])
        total_freq[lag:] += word_freq[:-lag]
    freq_scores = ((min_freq + total_freq // width) >> 1)[ends].astype(np.uint64)
    hashes = mix64(ngram_hashes(padded.values, width)[ends])
    shingles = RaggedArray.of_lengths(
        freq_scores << (64 - _FREQUENCY_BITS) | hashes >> _FREQUENCY_BITS, counts
    )

    for text_index in range(len(shingles)):
        shingles[text_index].sort()
    is_first_occurrence = np.ones(len(ends) + 1, bool)
    np.not_equal(
        shingles.values[1:], shingles.values[:-1], out=is_first_occurrence[1:-1]
    )
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])


def _summarize_shingle_sets(
    texts: DataFrame, shingler: Shingler, min_similarity: Fraction
) -> DataFrame:
    """Return the ``size``, 128-bit digest and extended prefix (``leading``) of each row's shingle set.

    A similar set can be missing at most ``spare`` of the set's shingles. Their first shared shingle is therefore
    among the first ``spare + 1`` (the prefix, or ``openers``), and their first ``needed`` shared shingles are in
    both extended prefixes.
    """

    def compute_slack(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (min_similarity.denominator - min_similarity.numerator)
            // min_similarity.denominator
        )

    def compute_extension(sizes: np.ndarray) -> np.ndarray:
        return 1 + compute_slack(sizes) // _SLACK_PER_EXTENSION

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sets = shingler(batch["text"])
            slack = compute_slack(sets.lengths)
            prefix_lengths = np.minimum(
                slack + compute_extension(sets.lengths), sets.lengths
            )
            prefixes = sets.values[
                concat_ranges(sets.bounds[:-1], prefix_lengths)
            ].view(np.int64)
            yield {
                "key": batch["key"],
                "size": sets.lengths,
                "set_id": mix64(sets.sums(sets.values, np.uint64)).view(np.int64),
                "set_check": sets.sums(
                    mix64(sets.values + GOLDEN_GAMMA), np.uint64
                ).view(np.int64),
                "leading": RaggedArray.of_lengths(prefixes, prefix_lengths).to_lists(),
                "spare": slack,
                "needed": compute_extension(sets.lengths - slack),
            }

    summary_schema = "size bigint, set_id bigint, set_check bigint, leading array<bigint>, spare int, needed int"
    return map_batches(
        texts, summarize, f"key {KEY_TYPE}, {summary_schema}", sized_by="text"
    )


def _find_candidates(summaries: DataFrame) -> DataFrame:
    """Return the sets that pass the extended prefix filter, with their shared prefix shingles as ``openers``."""
    by_shingle = summaries.select(
        "set_id", explode("leading").alias("shingle")
    ).groupBy("shingle")
    shared_flags = by_shingle.agg((F.min("set_id") != F.max("set_id")).alias("several"))
    shared, metrics = materialize_measured(
        shared_flags.where("several").select("shingle"), rows=count("*")
    )
    # The high bits of a shingle are not random, so mix the low bits into them for the Bloom filter.
    hashes = shared.select(expr("shingle ^ shiftleft(shingle, 32) AS hash"))
    bloom = summaries.sparkSession.sparkContext.broadcast(
        BloomFilter.of(hashes, "hash", metrics["rows"])
    )

    def prefilter_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            prefixes = RaggedArray.of_lists(batch["leading"])
            mask = bloom.value.may_hold(prefixes.values ^ prefixes.values << 32)
            rows = batch.drop_columns("leading").take(prefixes.owners[mask])
            in_prefix = prefixes.places[mask] <= rows["spare"].to_numpy()
            yield dict(zip(rows.schema.names, rows.columns)) | {
                "shingle": prefixes.values[mask],
                "opens": in_prefix,
            }

    schema = "set_id bigint, size bigint, needed int, shingle bigint, opens boolean"
    return (
        map_batches(
            summaries.drop("key", "set_check"),
            prefilter_shingles,
            schema,
            "leading",
            1 << 18,
        )
        .join(shared, "shingle", "left_semi")
        .groupBy("set_id", "size", "needed")
        .agg(collect_set(struct("shingle", "opens")).alias("shared"))
        .where("size(shared) >= needed")
        .selectExpr(
            "set_id", "size", "filter(shared, each -> each.opens).shingle AS openers"
        )
    )


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Assign each set to every ``cell`` where it may have a match, with its ``openers`` for that cell."""
    prefix_shingles = candidates.select(
        "set_id", "size", explode("openers").alias("opener")
    )
    cells = (
        prefix_shingles.groupBy("opener")
        .agg(F.min("set_id").alias("cell"), F.max("set_id").alias("last"))
        .where("cell != last")
        .drop("last")
    )
    return (
        lookup_join(prefix_shingles, cells, ["opener"])
        .groupBy("cell", "set_id")
        .agg(
            collect_set("opener").alias("openers"),
            greatest(F.max("size"), lit(_MIN_CELL_LOAD)).alias("load"),
        )
    )


def _recompute_shingle_sets(
    texts: DataFrame, shingler: Shingler, keys: DataFrame, key_count: int
) -> DataFrame:
    """Recompute the ``shingles`` for ``keys``, which avoids storing every set.

    Returns one row per key, and may include a few Bloom filter false positives.
    """
    digest_filter = BloomFilter.of(keys.select("key.digest"), "digest", key_count)
    bloom = texts.sparkSession.sparkContext.broadcast(digest_filter)

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            matched = batch.filter(
                bloom.value.may_hold(batch["key"].field("digest").to_numpy())
            )
            yield {
                "key": matched["key"],
                "shingles": shingler(matched["text"]).to_binaries(),
            }

    return map_batches(
        texts, build_sets, f"key {KEY_TYPE}, shingles binary", sized_by="text"
    ).dropDuplicates(["key"])


def _assign_tiles(
    members: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition each cell's sets into blocks, and replicate each set to all tiles (block pairs) of its block."""
    blocks = members.groupBy("cell").agg(
        least(ceil(F.sum("load") / block_shingles), count("*")).alias("blocks")
    )
    return (
        lookup_join(members, blocks, ["cell"])
        .withColumns({"key": col("node.key"), "block": pmod("set_check", "blocks")})
        .join(sets, "key")
        .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("cell", "low", "high", "block", "node", "copies", "openers", "shingles")
    )


def _join_tiles(tiles: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Join within each tile, returning each linked ``node``, its root there (``other``) and its ``linked_rows``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block").combine_chunks().to_batches()[0]
        packed = RaggedArray.of_texts(tile["shingles"])
        sets = RaggedArray(packed.values.view(np.uint64), packed.bounds // 8)
        indexed, probes = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
            for side in ("low", "high")
        )
        prefix_shingles = tile["openers"].flatten().to_numpy().view(np.uint64)

        copies = tile["copies"].to_numpy()
        roots = np.arange(len(sets))
        linked_rows = np.zeros(len(sets), np.int64)
        for probe, matches in find_similar_sets(
            sets, indexed, probes, min_similarity, prefix_shingles
        ):
            linked_rows[probe] += copies[matches].sum()
            linked_rows[matches] += copies[probe]
            should_merge = np.zeros(len(sets), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[probe]
        linked_indices = np.flatnonzero(linked_rows)
        nodes = tile["node"].take(linked_indices)
        root_nodes = tile["node"].take(roots[linked_indices])
        return pa.table(
            {
                "node": nodes,
                "other": root_nodes,
                "linked_rows": linked_rows[linked_indices],
            }
        )

    node_type = dict(tiles.dtypes)["node"]
    # Set the partition count explicitly, or AQE would coalesce partitions by input size, which understates the work.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_tile = tiles.repartition(n_partitions, "cell", "low", "high").groupBy(
        "cell", "low", "high"
    )
    return by_tile.applyInArrow(
        join_tile, f"node {node_type}, other {node_type}, linked_rows bigint"
    )
