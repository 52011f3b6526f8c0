"""Predict popularity from metadata for tracks that the catalog has not rated yet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, nvl

from tracklake.functions.dates import leading_year
from tracklake.models.linear import LinearModel
from tracklake.models.quality import report_metrics
from tracklake.operators.concurrent import run_concurrently
from tracklake.operators.joins import salted_lookup_join
from tracklake.operators.lineage import materialize, materialize_measured
from tracklake.plans.views import SONG_KEYS, get_latest_tracks, load_catalog
from tracklake.sources.lake import Lake

MODEL_NAME = "popularity"
HOLDOUT_MODULUS = 5
POPULARITY_MIDPOINT = 50.0

METADATA_COLUMNS = (
    *SONG_KEYS,
    *(
        "artist_id",
        "credit_ids",
        "album_id",
        "album_type",
        "album_total_tracks",
        "release_date",
    ),
    *("country_cnt", "duration_ms", "explicit", "track_number"),
)
# Target encoding groups: each maps to its join keys and the prior used for smoothing and when a track has no peers.
PEER_GROUPS = {
    "artist": (["artist_id"], "overall_level"),
    "album": (["album_id"], "artist_level"),
    "song": (list(SONG_KEYS), "album_level"),
}
FEATURES = {
    **{f"{group}_lead": f"{group}_level - overall_level" for group in PEER_GROUPS},
    "recency": "nvl2(release_year, (least(greatest(release_year, 1950), 2050) - 2000) / 25, 0)",
    "is_single": "album_type = 'single'",
    "is_compilation": "album_type = 'compilation'",
    "album_size": "ln(greatest(album_total_tracks, 1))",
    "album_place": "ln(greatest(track_number, 1))",
    "reach": "ln(greatest(country_cnt, 1))",
    "credits": "ln(greatest(size(credit_ids), 1))",
    "length": "if(duration_ms > 0, ln(duration_ms / 200000), 0)",
    "is_explicit": "explicit",
}


def with_features(
    lake: Lake, tracks: DataFrame, own: str = "bigint(NULL)"
) -> DataFrame:
    """Add feature columns using the saved peer group totals. ``tracks`` must contain ``METADATA_COLUMNS``.

    ``own`` is a SQL expression for the track's contribution to those totals. It is subtracted to avoid
    target leakage (leave-one-out encoding), so a training track is encoded from its peers only, like a new track.
    """
    df = tracks.withColumn(
        "overall_level",
        lit(lake.read_json(f"models/{MODEL_NAME}/overall.json")["level"]),
    )
    for group, (keys, prior_col) in PEER_GROUPS.items():
        group_totals = lake.spark.read.parquet(
            lake.path(f"models/{MODEL_NAME}/{group}_totals")
        )
        smoothed_mean = f"nvl((total - nvl({own}, 0) + {prior_col}) / (tracks - nvl2({own}, 1, 0) + 1), {prior_col})"
        df = salted_lookup_join(df, group_totals, keys, "left").selectExpr(
            *df.columns, f"{smoothed_mean} AS {group}_level"
        )
    return df.withColumn("release_year", leading_year("release_date")).selectExpr(
        *tracks.columns,
        "overall_level",
        *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
    )


def _with_prediction(features_df: DataFrame, model: LinearModel) -> DataFrame:
    estimate = col("overall_level") + model.prediction()
    return features_df.withColumn(
        "predicted_popularity", least(greatest(estimate, lit(0.0)), lit(100.0))
    )


def predict_popularity(lake: Lake, tracks: DataFrame) -> DataFrame:
    """Add ``predicted_popularity`` using the saved model. ``tracks`` must contain ``METADATA_COLUMNS``."""
    predictions = _with_prediction(
        with_features(lake, tracks), LinearModel.load(lake, MODEL_NAME)
    )
    return predictions.select(*tracks.columns, "predicted_popularity")


def train_popularity(lake: Lake, catalog: DataFrame) -> DataFrame:
    """Fit and save the model, report its holdout error, and return predictions for all current tracks."""
    latest_tracks = get_latest_tracks(
        catalog, "record_id", "popularity", *METADATA_COLUMNS
    ).selectExpr(
        "track_id",
        f"record_id % {HOLDOUT_MODULUS} = 0 AS is_test",
        "if(popularity BETWEEN 0 AND 100, popularity, NULL) AS popularity",
        *METADATA_COLUMNS,
    )
    tracks, global_stats = materialize_measured(
        latest_tracks.selectExpr("*", "if(is_test, NULL, popularity) AS known"),
        level=nvl(avg("known"), lit(POPULARITY_MIDPOINT)),
    )
    lake.write_json(f"models/{MODEL_NAME}/overall.json", global_stats)
    run_concurrently(
        lake.spark,
        *[partial(_save_group_totals, lake, tracks, group) for group in PEER_GROUPS],
    )

    features_df = materialize(
        with_features(lake, tracks, own="known").drop(*METADATA_COLUMNS)
    )
    model = LinearModel.fit(
        features_df.selectExpr("*", "known - overall_level AS lead"),
        list(FEATURES),
        "lead",
    )
    model.save(lake, MODEL_NAME)

    predictions = _with_prediction(features_df, model)
    metrics_df = predictions.where("is_test").selectExpr(
        "count(popularity) AS test_tracks",
        "sqrt(avg(pow(predicted_popularity - popularity, 2))) AS rmse",
        "sqrt(avg(pow(overall_level - popularity, 2))) AS baseline_rmse",
    )
    report_metrics(lake, MODEL_NAME, metrics_df.first().asDict())
    return predictions.select(
        "track_id", "is_test", "popularity", "predicted_popularity"
    )


def _save_group_totals(lake: Lake, tracks: DataFrame, group: str) -> None:
    keys = PEER_GROUPS[group][0]
    totals = tracks.groupBy(*keys).agg(
        F.sum("known").alias("total"), count("known").alias("tracks")
    )
    lake.publish(f"models/{MODEL_NAME}/{group}_totals", totals.dropna())


def popularity_model(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Train and save the model that predicts track popularity from artist, album, song and release metadata.

    A fifth of the tracks is held out, and the holdout error is reported alongside a baseline that
    predicts the mean. Returns one row per current track.
    """
    return train_popularity(Lake.at(spark, lake_root), load_catalog(spark, source))
