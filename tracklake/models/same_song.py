"""Classify whether a chart record and a catalog record are the same song, using manually labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, transform

from tracklake.functions.names import loose_name, loose_title, name_key, null_if_empty
from tracklake.models.linear import LinearModel
from tracklake.models.quality import compute_classification_metrics, report_metrics
from tracklake.operators.joins import lookup_join
from tracklake.operators.lineage import materialize
from tracklake.plans.views import load_catalog, load_chart
from tracklake.sources.inputs import read_labels
from tracklake.sources.lake import Lake

MODEL_NAME = "same_song"
# Split labels by chart record so that no pair appears in both the training and test sets.
IS_HELD_OUT = "chart_record_id % 5 = 0"

# Columns required to score a record pair.
CHART_PAIR_COLUMNS = (
    "track_name AS chart_title",
    "artist_name AS chart_artist",
    "duration_ms AS chart_length",
)
CATALOG_PAIR_COLUMNS = (
    "track_name AS catalog_title",
    "credit_names AS catalog_artists",
    "duration_ms AS catalog_length",
)

_COMPARISON_EXPRS = {
    "edits": "levenshtein(title_a, title_b)",
    "credited": "exists(artists_b, name -> name = artist_a OR (length(name) > 3 AND contains(artist_a, name)))",
    "artist_unknown": "artist_a IS NULL OR nvl(size(array_compact(artists_b)), 0) < 1",
    # Chart durations may be in seconds or milliseconds, so try both and use the smaller difference.
    "seconds_apart": """if(chart_length > 0 AND catalog_length > 0,
        least(abs(chart_length - catalog_length / 1000), abs(chart_length - catalog_length) / 1000), NULL)""",
}
FEATURES = {
    "same_title": "edits = 0",
    "near_title": "edits <= 2",
    "title_likeness": "1 - edits / greatest(length(title_a), length(title_b))",
    "title_is_sequel": "edits > 0 AND (startswith(title_a, title_b) OR startswith(title_b, title_a))",
    "no_title": "edits IS NULL",
    "same_lead": "get(artists_b, 0) = artist_a",
    "any_credit": "credited",
    "no_artist": "artist_unknown",
    "same_length": "seconds_apart <= 3",
    "length_likeness": "exp(-seconds_apart / 10)",
    "no_length": "seconds_apart IS NULL",
    "title_and_credit": "edits = 0 AND credited",
    "title_and_length": "edits <= 2 AND seconds_apart <= 3",
    "credit_and_length": "credited AND seconds_apart <= 3",
}


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add feature columns to pairs that contain ``CHART_PAIR_COLUMNS`` and ``CATALOG_PAIR_COLUMNS``."""

    def normalize_name(name, normalizer):
        """Normalize a name, falling back to its exact key if the result is empty (e.g. an emoji-only name)."""
        return coalesce(null_if_empty(normalizer(name)), null_if_empty(name_key(name)))

    normalized_cols = {
        "title_a": normalize_name("chart_title", loose_title),
        "title_b": normalize_name("catalog_title", loose_title),
        "artist_a": normalize_name("chart_artist", loose_name),
        "artists_b": transform(
            "catalog_artists", lambda name: normalize_name(name, loose_name)
        ),
    }
    return (
        pairs.withColumns(normalized_cols)
        .selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in _COMPARISON_EXPRS.items()]
        )
        .selectExpr(
            *pairs.columns, *[f"{expr} AS {name}" for name, expr in FEATURES.items()]
        )
    )


def score_pairs(model: LinearModel, pairs: DataFrame) -> DataFrame:
    """Add the ``match_probability`` of each pair."""
    return with_pair_features(pairs).select(
        *pairs.columns, model.prediction().alias("match_probability")
    )


def build_labelled_pairs(
    labels: DataFrame, chart: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join labels to their chart and catalog records and add ``is_test``. Drop labels missing either record."""
    pairs = labels
    for records, key, columns in (
        (chart, "chart_record_id", CHART_PAIR_COLUMNS),
        (catalog, "catalog_record_id", CATALOG_PAIR_COLUMNS),
    ):
        labelled_df = lookup_join(
            records.selectExpr(f"record_id AS {key}", *columns),
            labels.select(key).distinct(),
            [key],
            "semi",
        )
        pairs = lookup_join(pairs, labelled_df.dropDuplicates([key]), [key])
    return pairs.withColumn("is_test", F.expr(IS_HELD_OUT))


def train_same_song(
    lake: Lake, labels: DataFrame, chart: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Fit and save the model, report its holdout metrics, and return predictions for all labelled pairs."""
    features_df = with_pair_features(build_labelled_pairs(labels, chart, catalog))
    features_df = materialize(
        features_df.select("label_id", "is_test", "same_song", *FEATURES)
    )
    model = LinearModel.fit(
        features_df.where("NOT is_test"), list(FEATURES), "same_song", logistic=True
    )
    model.save(lake, MODEL_NAME)
    predictions = features_df.select(
        "label_id",
        "is_test",
        "same_song",
        model.prediction().alias("match_probability"),
    )
    report_metrics(
        lake,
        MODEL_NAME,
        compute_classification_metrics(
            predictions.where("is_test"), "same_song", "match_probability"
        ),
    )
    return predictions


def match_classifier(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Train and save the classifier that predicts whether two records are the same song.

    Labels for a fifth of the chart records are held out for evaluation. Returns one row
    per label whose records exist, with its ``match_probability``.
    """
    labels = read_labels(spark, source)
    chart = load_chart(spark, source)
    catalog = load_catalog(spark, source)
    return train_same_song(Lake.at(spark, lake_root), labels, chart, catalog)
