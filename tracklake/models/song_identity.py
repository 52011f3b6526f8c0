"""Entity resolution: assign stable song ids across both feeds, spelling variants, releases and title changes.

Each record contributes aliases: its exact names, its loose (normalized) names and, for catalog records,
its track id and valid ISRC. Title normalization strips only version suffixes, so the movements of a
work remain distinct. Aliases that co-occur belong to the same song. A chart spelling that shares no
alias with the catalog is linked to its most probable catalog match by the same-song model.

Each id is prefixed with the number of the batch that issued it. When a later record causes two songs to
merge, the older id is kept and the newer one becomes an alias, so it can still be looked up.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    octet_length,
    transform,
)

from tracklake.functions.names import loose_name, null_if_empty, song_title, valid_isrc
from tracklake.models.linear import LinearModel
from tracklake.models.quality import report_metrics
from tracklake.models.same_song import (
    CATALOG_PAIR_COLUMNS,
    CHART_PAIR_COLUMNS,
    IS_HELD_OUT,
    MODEL_NAME,
    score_pairs,
    train_same_song,
)
from tracklake.operators.components import connected_components
from tracklake.operators.days import filter_run_dates
from tracklake.operators.edit_distance import edit_distance_join
from tracklake.operators.joins import lookup_join, salted_lookup_join, with_group_stats
from tracklake.operators.latest import latest_per_key
from tracklake.operators.lineage import materialize
from tracklake.plans.views import SONG_KEYS, load_catalog, load_chart
from tracklake.sources.inputs import read_labels
from tracklake.sources.lake import Lake, TableSpec
from tracklake.sources.merged import MergedTable

# How an alias is linked to the catalog, in descending order of confidence.
LINK_TYPES = ("exact", "loose", "learned", "unmatched")
EXACT, LOOSE, LEARNED, UNMATCHED = range(len(LINK_TYPES))
MIN_PROBABILITY = 0.6

# Each daily partition stores song ids as of when it was written. Read through song_records to get current ids.
SONG_RECORDS = TableSpec(
    "usage/songs/records",
    "feed string, record_id bigint, track_name string, artist_name string, song_id string, link string",
)
_SPELLING_COLUMNS = """anchor string, listed boolean, loose string, loose_title string, loose_artists array<string>,
    track_name string, artist_name string, credit_names array<string>, duration_ms bigint"""
_EXPLODE_CREDITS_EXPR = "explode(array_append(loose_artists, get(loose_artists, 0) || get(loose_artists, 1)))"


def _build_alias(alias_type: str, *parts: Column | str) -> Column:
    """Build a readable alias such as ``isrc|3:XX1``, length-prefixed to avoid collisions; null if any part is null or empty."""
    encoded_parts = [
        concat(
            lit("|"), octet_length(part).cast("string"), lit(":"), null_if_empty(part)
        )
        for part in parts
    ]
    return concat(lit(alias_type), *encoded_parts)


def union_feeds(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union both feeds, flagging catalog records as ``listed`` and adding each record's primary alias, ``anchor``."""
    common_cols = (
        "record_id",
        "run_date",
        *SONG_KEYS,
        "track_name",
        "artist_name",
        "duration_ms",
    )
    records = catalog.selectExpr(
        "true AS listed", *common_cols, "credit_names", "track_id", "isrc"
    ).unionByName(
        chart.selectExpr(
            "false AS listed", *common_cols, "array(artist_name) AS credit_names"
        ),
        allowMissingColumns=True,
    )
    aliases = {
        "track": _build_alias("track", "track_id"),
        "isrc": _build_alias("isrc", valid_isrc("isrc")),
    }
    return records.withColumns(aliases).withColumn(
        "anchor", coalesce(_build_alias("exact", *SONG_KEYS), "track", "isrc")
    )


class SongMaster:
    """Persistent store of song aliases, with one representative record per spelling for model scoring."""

    def __init__(self, lake: Lake):
        self._records = lake.table(SONG_RECORDS)
        self._aliases = MergedTable(
            lake,
            "usage/songs/aliases",
            "alias string, song_id string, link int",
            _deduplicate_aliases,
        )
        self._spellings = MergedTable(
            lake, "usage/songs/spellings", _SPELLING_COLUMNS, _deduplicate_spellings
        )

    def update(self, records: DataFrame, model: LinearModel) -> None:
        """Merge records from any run dates into the master. This operation is idempotent."""
        input_cols = (
            "anchor",
            "listed",
            "track",
            "isrc",
            "track_name",
            "artist_name",
            "credit_names",
            "duration_ms",
        )
        incoming_df = materialize(
            _with_loose_forms(
                records.where("anchor IS NOT NULL").select(*input_cols).distinct()
            )
        )
        self._spellings.append(incoming_df.drop("track", "isrc"))
        spellings = self._spellings_near(incoming_df)
        # The shortest catalog spelling of each normalized form is canonical; the others get a loose link.
        canonical_df = latest_per_key(
            spellings.where("listed"), ["loose"], ["-octet_length(anchor)", "anchor"]
        )
        joined_df = salted_lookup_join(
            incoming_df,
            canonical_df.selectExpr("loose", "anchor AS plainest"),
            ["loose"],
            "left",
        )
        link_expr = f"CASE WHEN NOT listed THEN {UNMATCHED} WHEN anchor != plainest THEN {LOOSE} ELSE {EXACT} END AS link"
        direct_links = joined_df.selectExpr(
            "anchor", "array(anchor, loose, track, isrc) AS aliases", link_expr
        )
        links = materialize(direct_links.union(self._inferred_ties(spellings, model)))
        batch_id = len(self._aliases.merged_batches())
        self._aliases.merge(batch_id, _assign_song_ids(links, self._aliases, batch_id))

    def resolve(self, records: DataFrame) -> DataFrame:
        """Deduplicate records and add ``song_id`` and ``link``; both are null without names, a track id or an ISRC."""
        distinct_df = records.select(
            "listed", "record_id", "run_date", "track_name", "artist_name", "anchor"
        ).distinct()
        aliases = self._aliases.read(records.selectExpr("anchor AS alias").distinct())
        return salted_lookup_join(
            distinct_df,
            aliases.withColumnRenamed("alias", "anchor"),
            ["anchor"],
            "left",
        ).select(
            expr("if(listed, 'catalog', 'chart') AS feed"),
            *("record_id", "run_date", "track_name", "artist_name", "song_id"),
            get(lit(list(LINK_TYPES)), "link").alias("link"),
        )

    def redirects(self) -> DataFrame:
        """Map every ``issued_id`` to its current ``song_id``."""
        id_aliases = self._aliases.read().where("startswith(alias, 'song:')")
        return id_aliases.selectExpr(
            "substr(alias, length('song:') + 1) AS issued_id", "song_id"
        )

    def stored_records(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the records for ``days`` (all by default), remapped to their current song ids."""
        id_mapping = (
            self.redirects().where("issued_id != song_id").toDF("song_id", "current_id")
        )
        stored_df = self._records.read(days)
        joined_df = salted_lookup_join(stored_df, id_mapping, ["song_id"], "left")
        return joined_df.withColumn(
            "song_id", coalesce("current_id", "song_id")
        ).select(*stored_df.columns)

    def _spellings_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return all stored spellings that share an artist credit with an incoming one. No others can be affected."""
        incoming_credits = incoming_df.selectExpr(
            f"{_EXPLODE_CREDITS_EXPR} AS credit"
        ).distinct()
        stored_credits = self._spellings.read_unmerged().selectExpr(
            "anchor", f"{_EXPLODE_CREDITS_EXPR} AS credit"
        )
        anchors = (
            lookup_join(stored_credits, incoming_credits, ["credit"], "left_semi")
            .select("anchor")
            .distinct()
        )
        return materialize(self._spellings.read(anchors).where("loose IS NOT NULL"))

    def _inferred_ties(self, spellings: DataFrame, model: LinearModel) -> DataFrame:
        """Link unmatched chart spellings to the catalog by normalized form, falling back to the model."""
        catalog_df = spellings.where("listed")
        chart_df = spellings.where("NOT listed")
        matched_df = self._aliases.read(chart_df.selectExpr("anchor AS alias")).where(
            f"link < {UNMATCHED}"
        )
        unmatched_df = materialize(
            chart_df.join(
                matched_df.selectExpr("alias AS anchor"), "anchor", "left_anti"
            )
        )
        catalog_keys = catalog_df.select("loose").distinct()
        loose_matches = lookup_join(unmatched_df, catalog_keys, ["loose"], "left_semi")
        model_matches = _find_best_candidates(
            model,
            lookup_join(unmatched_df, catalog_keys, ["loose"], "left_anti"),
            catalog_df,
        )
        return loose_matches.select("anchor", array("anchor"), lit(LOOSE)).union(
            model_matches.select("anchor", array("anchor", "candidate"), lit(LEARNED))
        )


def _with_loose_forms(spellings: DataFrame) -> DataFrame:
    normalized_df = spellings.withColumns(
        {
            "loose_title": song_title("track_name"),
            "loose_artists": transform("credit_names", loose_name),
        }
    )
    return normalized_df.withColumn(
        "loose", _build_alias("loose", "loose_title", get("loose_artists", 0))
    )


def _find_best_candidates(
    model: LinearModel, unmatched_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return at most one ``candidate`` per unmatched ``anchor``, so a prediction never merges two catalog songs.

    Candidates have a title within a small edit distance and credit the artist in any position or as "first & second".
    One representative per normalized form is scored, and the result applies to all spellings with that form.
    """
    unmatched_df = materialize(unmatched_df)
    queries = latest_per_key(
        unmatched_df, ["loose"], ["duration_ms", "anchor"]
    ).selectExpr(
        "get(loose_artists, 0) AS group",
        "loose_title AS wanted",
        "loose",
        *CHART_PAIR_COLUMNS,
    )
    blocking_key_expr = f"{_EXPLODE_CREDITS_EXPR} AS group"
    credits = catalog_df.selectExpr(
        blocking_key_expr,
        "loose_title AS known",
        "anchor AS candidate",
        *CATALOG_PAIR_COLUMNS,
    )
    matching_credits = lookup_join(
        credits, queries.select("group").distinct(), ["group"], "left_semi"
    )
    candidates = materialize(
        latest_per_key(
            matching_credits,
            ["group", "known"],
            ["-length(catalog_title)", "candidate"],
        )
    )

    similar_titles = edit_distance_join(
        queries.selectExpr("group", "wanted AS text"),
        candidates.selectExpr("group", "known AS text"),
    )
    pairs = score_pairs(
        model,
        similar_titles.join(queries, ["group", "wanted"]).join(
            candidates, ["group", "known"]
        ),
    )
    matches = pairs.select("loose", "candidate", "match_probability").where(
        f"match_probability >= {MIN_PROBABILITY}"
    )
    return lookup_join(
        unmatched_df,
        latest_per_key(matches, ["loose"], ["match_probability", "candidate"]),
        ["loose"],
    )


def _assign_song_ids(
    links: DataFrame, aliases: MergedTable, batch_id: int
) -> DataFrame:
    """Return the alias rows to upsert for the given links ``(anchor, aliases, link)``.

    Each anchor's aliases are assigned its existing song id, or a new id if it has none. Songs that
    share an alias are merged. The graph contains only these conflicts, so it stays much smaller
    than the batch and does not grow with the history.
    """
    new_id_expr = f"'{batch_id:06d}-' || left(sha2(anchor, 256), 24)"
    existing_ids = aliases.read(
        links.selectExpr("anchor AS alias").distinct()
    ).selectExpr("alias AS anchor", "song_id")
    links_with_ids = salted_lookup_join(links, existing_ids, ["anchor"], "left")
    proposed_df = materialize(
        links_with_ids.selectExpr(
            "aliases", f"nvl(song_id, {new_id_expr}) AS node", "link"
        )
        .selectExpr("explode(aliases) AS alias", "node", "link")
        .where("alias IS NOT NULL")
        .distinct()
    )
    assignments = materialize(
        proposed_df.union(aliases.read(proposed_df.select("alias").distinct()))
    )
    merges = connected_components(
        with_group_stats(assignments, ["alias"], other=F.min("node")).select(
            "node", "other"
        )
    )

    resolved_df = salted_lookup_join(proposed_df, merges, ["node"], "left").selectExpr(
        "alias", "nvl(root, node) AS song_id", "link"
    )
    batch_aliases = resolved_df.selectExpr(
        "explode(array(alias, 'song:' || song_id)) AS alias", "song_id", "link"
    )
    remapped_aliases = lookup_join(
        aliases.read(merges.selectExpr("node AS song_id")),
        merges.toDF("song_id", "root"),
        ["song_id"],
    )
    return batch_aliases.union(remapped_aliases.select("alias", "root", "link"))


def _deduplicate_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.groupBy("alias").agg(
        F.min("song_id").alias("song_id"), F.min("link").alias("link")
    )


def _deduplicate_spellings(spellings: DataFrame) -> DataFrame:
    return latest_per_key(
        spellings, ["anchor", "listed"], ["duration_ms", "credit_names", "track_name"]
    )


def evaluate_against_labels(labels: DataFrame, resolved_df: DataFrame) -> dict:
    """Compute precision and recall against the labels, treating a shared song id as a predicted match."""
    pairs = labels.where("same_song IS NOT NULL")
    for feed in ("chart", "catalog"):
        song_ids = resolved_df.where(col("feed") == feed).select("record_id", "song_id")
        pairs = lookup_join(
            pairs,
            song_ids.toDF(f"{feed}_record_id", f"{feed}_song"),
            [f"{feed}_record_id"],
        )
    metrics_df = pairs.selectExpr(
        "count(*) AS labels",
        "avg(if(chart_song = catalog_song, int(same_song), NULL)) AS precision",
        "try_divide(count_if(same_song AND chart_song = catalog_song), count_if(same_song)) AS recall",
    )
    return metrics_df.first().asDict()


def song_master(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Assign a stable song id to every chart and catalog record.

    Merges ``days`` (all by default) into the master in ``lake_root``; previously issued ids stay valid.
    Uses the lake's same-song model, training it first if none exists; run ``match_classifier`` to retrain
    it. Returns one row per record, with ``link`` indicating how it was matched to its song.
    """
    lake = Lake.at(spark, lake_root)
    chart = load_chart(spark, source)
    catalog = load_catalog(spark, source)
    labels = read_labels(spark, source)
    try:
        model = LinearModel.load(lake, MODEL_NAME)
    except FileNotFoundError:
        train_same_song(lake, labels, chart, catalog)
        model = LinearModel.load(lake, MODEL_NAME)
    master = SongMaster(lake)
    records = filter_run_dates(union_feeds(chart, catalog), days)
    master.update(records, model)

    table = lake.table(SONG_RECORDS)
    written_days = table.replace_days(master.resolve(records), days or ())
    report_metrics(
        lake,
        "song_master",
        evaluate_against_labels(labels.where(IS_HELD_OUT), master.stored_records()),
    )
    return table.read(written_days)


def song_records(
    spark: SparkSession, lake_root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the song master's records with current song ids, reflecting all merges since they were written."""
    return SongMaster(Lake.at(spark, lake_root)).stored_records(days)


def song_redirects(spark: SparkSession, lake_root: str) -> DataFrame:
    """Map every song id ever issued to its current id."""
    return SongMaster(Lake.at(spark, lake_root)).redirects()
