"""Cluster catalog tracks into segments by popularity, duration and market count."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from tracklake.operators.lineage import materialize_measured
from tracklake.plans.views import get_latest_tracks, load_catalog
from tracklake.sources.lake import Lake

MODEL_FILE = "models/track_segments/segments.json"
NUM_SEGMENTS = 8
FEATURE_EXPRS = ("popularity", "ln(duration_ms)", "country_cnt")
# In the rare case that k-means produces an empty cluster, retry with the next seed.
SEEDS = (1, 2, 3, 4, 5)


@dataclass(frozen=True)
class Segmentation:
    """Per-feature means and standard deviations, and the centroids (``centres``) in standardized feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, lake: Lake) -> Segmentation:
        """Load the saved segmentation for assigning new tracks to segments."""
        return cls(**lake.read_json(MODEL_FILE))

    def point(self) -> list[str]:
        """Return SQL expressions for a track's standardized features. Zero-variance features map to 0."""
        return [
            f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for expr, mean, stddev in zip(FEATURE_EXPRS, self.means, self.deviations)
        ]

    def segment(self) -> Column:
        """Return the index of the centroid nearest to each track."""
        distances = ", ".join(
            " + ".join(
                f"pow({coordinate} - {value!r}D, 2)"
                for coordinate, value in zip(self.point(), centroid)
            )
            for centroid in self.centres
        )
        return F.expr(
            f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
        )


def segment_tracks(lake: Lake, catalog: DataFrame) -> DataFrame:
    """Cluster current tracks whose three features are valid, save the model, and assign each track a segment."""
    latest_tracks = get_latest_tracks(
        catalog, "popularity", "duration_ms", "country_cnt"
    )
    tracks, stats = materialize_measured(
        latest_tracks.where(
            "popularity BETWEEN 0 AND 100 AND duration_ms > 0 AND country_cnt IS NOT NULL"
        ),
        tracks=count("*"),
        means=array(*[F.expr(f"avg({expr})") for expr in FEATURE_EXPRS]),
        deviations=array(
            *[
                F.expr(f"if(min({expr}) < max({expr}), stddev_pop({expr}), 0D)")
                for expr in FEATURE_EXPRS
            ]
        ),
    )
    segmentation = Segmentation(
        stats["means"], stats["deviations"], centres=[[0.0] * len(FEATURE_EXPRS)]
    )
    if stats["tracks"]:
        features_df = tracks.select(
            array_to_vector(F.expr(f"array({', '.join(segmentation.point())})")).alias(
                "features"
            )
        )
        segmentation = replace(segmentation, centres=_fit_centroids(features_df))
    lake.write_json(MODEL_FILE, asdict(segmentation))
    return tracks.withColumn("segment", segmentation.segment())


def _fit_centroids(features_df: DataFrame) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order of popularity."""
    for seed in SEEDS:
        model = KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=200, tol=0.005).fit(
            features_df
        )
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def track_segments(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Cluster the current tracks into eight segments using k-means on popularity, duration and market count.

    Scaling parameters and centroids are saved for assigning new tracks. Returns one row per track with
    valid values for all three features; segment 0 is the least popular.
    """
    return segment_tracks(Lake.at(spark, lake_root), load_catalog(spark, source))
