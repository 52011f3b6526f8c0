"""Track availability by market.

A track is available in dozens of markets, and many tracks share the same market list.
These jobs therefore operate on whole lists and explode them as late as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tracklake.functions.bits import BITS, bitmask_agg, set_bits
from tracklake.functions.lists import distinct_entries
from tracklake.functions.measures import dual_score
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize
from tracklake.operators.ranking import top_k
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    get_daily_plays,
    get_daily_tracks,
    load_catalog,
    load_chart,
    filter_valid_songs,
)

MARKET_CHART_LENGTH = 50


def summarise_market_availability(catalog: DataFrame) -> DataFrame:
    """Compute track, primary artist and exclusive track counts and catalog share per day and market.

    Market lists are shuffled as hashes and then replaced by bitmasks. An artist's markets are the
    bitwise OR of their tracks' masks, so artists are counted without a row per artist and market.
    """
    catalog_with_list_id = catalog.withColumn("list_id", xxhash64("available_markets"))
    bit_positions, masks = _build_market_masks(catalog_with_list_id)
    tracks = materialize(
        get_daily_tracks(catalog_with_list_id, "artist_id", "list_id").drop("track_id")
    )
    track_counts = (
        lookup_join(tracks, masks, ["list_id"])
        .groupBy("run_date", "artist_id", "word", "mask")
        .agg(
            count("*").alias("track_count"),
            count_if("is_exclusive").alias("exclusive_tracks"),
        )
    )
    artist_masks = (
        track_counts.groupBy("run_date", "artist_id", "word")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("artist_count", isnotnull("artist_id").cast("bigint"))
    )
    count_cols = ("track_count", "artist_count", "exclusive_tracks")
    sum_exprs = [zeroifnull(F.sum(column)).alias(column) for column in count_cols]
    market_totals = (
        track_counts.unionByName(artist_masks, allowMissingColumns=True)
        .groupBy("run_date", "word", "mask")
        .agg(*sum_exprs)
        .withColumn("bit", explode(set_bits(col("mask"))))
        .groupBy("run_date", "word", "bit")
        .agg(*sum_exprs)
        .join(bit_positions, ["word", "bit"])
    )
    day_totals = tracks.groupBy("run_date").agg(count("*").alias("day_total"))
    return market_totals.join(broadcast(day_totals), "run_date").selectExpr(
        "run_date", "market", *count_cols, "track_count / day_total AS catalog_share"
    )


def _build_market_masks(catalog_with_list_id: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each market's ``word`` and ``bit`` position, and each list's ``mask`` for every word with a bit set."""
    list_markets = materialize(
        catalog_with_list_id.select("list_id", "available_markets")
        .distinct()
        .select("list_id", distinct_entries("available_markets").alias("markets"))
        .selectExpr(
            "list_id", "size(markets) = 1 AS is_exclusive", "explode(markets) AS market"
        )
    )
    indexed_markets = (
        list_markets.select("market")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    bit_positions = materialize(
        indexed_markets.selectExpr(
            "market", f"number DIV {BITS} AS word", f"int(number % {BITS}) AS bit"
        )
    )
    grouped = lookup_join(list_markets, bit_positions, ["market"]).groupBy(
        "list_id", "is_exclusive", "word"
    )
    return bit_positions, grouped.agg(bitmask_agg("bit").alias("mask"))


def get_top_songs_per_market(
    chart: DataFrame, catalog: DataFrame, limit: int = MARKET_CHART_LENGTH
) -> DataFrame:
    """Return the top songs per day and market, scored by each song's most popular release available there.

    A song outside the top k for its market list cannot reach the top k in any of those markets,
    so only each list's top k are exploded. Songs whose score might overflow could be dropped from
    a market later, so they bypass this pruning and do not displace other songs during it.
    """
    songs_with_popularity = filter_valid_songs(catalog).where("popularity IS NOT NULL")
    popularity_by_list = songs_with_popularity.groupBy(
        *SONG_DAY_KEYS, "available_markets"
    ).agg(F.max("popularity").alias("popularity"))
    max_popularity = catalog.agg(greatest(F.max("popularity"), lit(0))).first()[0]
    might_overflow = dual_score(popularity=lit(max_popularity)).isNull()
    list_scores = lookup_join(
        popularity_by_list, get_daily_plays(chart), SONG_DAY_KEYS
    ).withColumns(
        {
            "dual_score": dual_score(),
            "rivals": xxhash64(
                "available_markets", when(might_overflow, struct(*SONG_KEYS))
            ),
        }
    )
    rank_order = [desc("dual_score"), *SONG_KEYS]
    market_scores = (
        top_k(
            list_scores,
            ["run_date", "rivals", "available_markets"],
            rank_order,
            limit,
            "list_rank",
        )
        .select(
            *SONG_DAY_KEYS,
            "playcount",
            "popularity",
            explode("available_markets").alias("market"),
        )
        .groupBy(*SONG_DAY_KEYS, "market", "playcount")
        .agg(F.max("popularity").alias("popularity"))
        .select(*SONG_DAY_KEYS, "market", dual_score().alias("dual_score"))
        .where("market IS NOT NULL AND dual_score IS NOT NULL")
    )
    ranked = top_k(
        market_scores, ["run_date", "market"], rank_order, limit, "market_rank"
    )
    return ranked.select("run_date", "market", "market_rank", *SONG_KEYS, "dual_score")


def detect_availability_changes(catalog: DataFrame) -> DataFrame:
    """Return the markets added or removed for each track since its previous daily record with a non-null market list."""
    track_window = Window.partitionBy("track_id").orderBy("run_date")
    markets_by_change_type = create_map(
        lit("added"),
        array_except("available_markets", "previous_markets"),
        lit("removed"),
        array_except("previous_markets", "available_markets"),
    )
    return (
        get_daily_tracks(
            catalog.where("available_markets IS NOT NULL"), "available_markets"
        )
        .withColumn("previous_date", lag("run_date").over(track_window))
        .withColumn("previous_markets", lag("available_markets").over(track_window))
        .where("available_markets != previous_markets")
        .select(
            "track_id",
            "run_date",
            "previous_date",
            explode(markets_by_change_type).alias("change_type", "markets"),
        )
        .select(
            "track_id",
            "run_date",
            explode("markets").alias("market"),
            "previous_date",
            "change_type",
        )
        .where("market IS NOT NULL")
    )


def market_availability(spark: SparkSession, source: str) -> DataFrame:
    """Measure the share of each day's catalog that is available in each market.

    Returns one row per day and market, with counts of tracks, primary artists, and tracks exclusive to
    that market.
    """
    return summarise_market_availability(load_catalog(spark, source))


def market_top_songs(spark: SparkSession, source: str) -> DataFrame:
    """Build a daily top 50 per market from the songs available there.

    A song is scored by its most popular release in that market. Returns one row per day, market and
    rank.
    """
    return get_top_songs_per_market(
        load_chart(spark, source), load_catalog(spark, source)
    )


def market_changes(spark: SparkSession, source: str) -> DataFrame:
    """Detect changes in each track's market availability.

    Returns one row per track, day and market that was added or removed. Neither a null market list nor
    absence from the feed counts as a removal.
    """
    return detect_availability_changes(load_catalog(spark, source))
