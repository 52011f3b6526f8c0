"""Forecast the next day's cumulative play count for each charting song.

Daily plays follow a song's recent level and weekly seasonality, with occasional spikes and count
corrections. The level is the song's latest daily gain, or its 7-day rolling median if that gain is
an outlier. A single regression across all songs predicts the next gain relative to that level.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expm1,
    first,
    greatest,
    lit,
    sort_array,
)

from tracklake.models.linear import LinearModel
from tracklake.models.quality import report_metrics
from tracklake.operators.days import collect_run_dates
from tracklake.operators.lineage import materialize
from tracklake.plans.charts.plays import with_play_deltas
from tracklake.plans.views import SONG_KEYS, get_daily_plays, load_chart
from tracklake.sources.lake import Lake

MODEL_NAME = "play_forecast"
RECENT_DAYS = 7
# Log-scale threshold: a day with about twice or half the typical plays is an outlier.
OUTLIER_THRESHOLD = 0.7

FEATURES = {
    "median_lead": "median - level",
    "previous_lead": f"if(abs(previous - level) < {OUTLIER_THRESHOLD}, previous - level, 0)",
    **{f"weekday_{day}": f"weekday(run_date) = {day}" for day in range(7)},
}


def build_forecast_features(plays: DataFrame) -> DataFrame:
    """Return the log-scale ``level``, point-in-time features and next-day targets for each song and day."""
    song_window = Window.partitionBy(*SONG_KEYS).orderBy("day_number")
    previous_day_window = song_window.rangeBetween(-1, -1)
    next_day_window = song_window.rangeBetween(1, 1)
    return (
        with_play_deltas(plays)
        .selectExpr(
            "*", "unix_date(run_date) AS day_number", "log1p(plays_per_day) AS today"
        )
        .withColumns(
            {
                "recent": sort_array(
                    collect_list("today").over(
                        song_window.rangeBetween(1 - RECENT_DAYS, 0)
                    )
                ),
                "previous": first("today").over(previous_day_window),
                "next": first("today").over(next_day_window),
                "next_playcount": first("playcount").over(next_day_window),
            }
        )
        .selectExpr("*", "get(recent, (size(recent) - 1) DIV 2) AS median")
        .selectExpr(
            "*",
            f"if(abs(today - median) < {OUTLIER_THRESHOLD}, today, median) AS level",
        )
        .selectExpr(
            *SONG_KEYS,
            *(
                "run_date",
                "previous_date",
                "playcount",
                "gain",
                "level",
                "next_playcount",
            ),
            f"if(abs(next - level) < {OUTLIER_THRESHOLD}, next - level, NULL) AS next_lead",
            *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
        )
    )


def forecast_day(lake: Lake, chart: DataFrame, target_date: date) -> DataFrame:
    """Forecast play counts for ``target_date`` from earlier data, for songs present on both preceding days.

    Where actual counts are available, report the error alongside a naive baseline that repeats the last gain.
    """
    cutoff_date = target_date - timedelta(days=1)
    features_df = materialize(build_forecast_features(get_daily_plays(chart)))
    model = LinearModel.fit(
        features_df.where(col("run_date") < cutoff_date), list(FEATURES), "next_lead"
    )
    model.save(lake, MODEL_NAME)

    expected_gain = greatest(expm1(col("level") + model.prediction()), lit(0.0))
    forecasts = features_df.where(
        (col("run_date") == cutoff_date) & (datediff("run_date", "previous_date") == 1)
    ).select(
        *SONG_KEYS,
        col("next_playcount").alias("actual_playcount"),
        (col("playcount") + expected_gain).alias("predicted_playcount"),
        F.expr("double(playcount) + greatest(gain, 0)").alias("baseline"),
    )
    metrics_df = forecasts.selectExpr(
        "count(actual_playcount) AS songs",
        "percentile_approx(abs(predicted_playcount - actual_playcount), 0.5) AS median_error",
        "percentile_approx(abs(baseline - actual_playcount), 0.5) AS baseline_median_error",
    )
    report_metrics(lake, MODEL_NAME, metrics_df.first().asDict())
    return forecasts.drop("baseline")


def play_forecast(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Train and save the next-day play count model, and evaluate it on the latest run date.

    Returns one row per song with a count on both preceding days, containing the forecast and the
    actual count, which is held out from training.
    """
    chart = load_chart(spark, source)
    return forecast_day(
        Lake.at(spark, lake_root),
        chart,
        max(collect_run_dates(chart), default=date.today()),
    )
