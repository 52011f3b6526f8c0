"""Predict which songs will be off the chart in a week, based on chart history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    isnull,
    ln,
    unix_date,
    when,
)

from tracklake.models.linear import LinearModel
from tracklake.models.quality import compute_classification_metrics, report_metrics
from tracklake.operators.days import filter_run_dates, collect_run_dates, with_calendar
from tracklake.operators.lineage import materialize
from tracklake.plans.charts.plays import with_play_deltas
from tracklake.plans.views import (
    SONG_KEYS,
    SONG_DAY_KEYS,
    load_chart,
    filter_valid_songs,
)
from tracklake.sources.lake import Lake

MODEL_NAME = "chart_exit"
HORIZON_DAYS = 7

# Pace is the log of plays per day. It is centred on the daily mean to remove day-of-week effects,
# and tanh limits the influence of outliers.
FEATURES = {
    "standing": "tanh((pace - day_pace) / 2)",
    "trend": "tanh(2 * (pace - week_pace - day_trend))",
    "size": "tanh((log1p(playcount) - day_size) / 4)",
    "no_pace": "pace IS NULL",
    "presence": "recent_days / least(day_no + 1, 7)",
    "is_new": "recent_days = 1",
}


def build_exit_features(chart: DataFrame, run_dates: list[date]) -> DataFrame:
    """Build point-in-time features per song and run date, labelled with whether it had ``exited`` a week later.

    The label is null if the later date is not in ``run_dates``. Rows from other dates are ignored.
    """
    song_window = Window.partitionBy(*SONG_KEYS).orderBy("day_no")
    label_window = (
        Window.partitionBy(*SONG_KEYS)
        .orderBy(unix_date("run_date"))
        .rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
    )
    plays = (
        filter_valid_songs(filter_run_dates(chart, run_dates))
        .groupBy(*SONG_DAY_KEYS)
        .agg(F.expr("max(if(playcount >= 0, playcount, NULL))").alias("playcount"))
    )
    song_stats = materialize(
        with_calendar(with_play_deltas(plays), run_dates).select(
            *SONG_DAY_KEYS,
            "day_no",
            "playcount",
            # Take the two-day minimum to suppress one-day spikes.
            F.min(ln("plays_per_day"))
            .over(song_window.rangeBetween(-1, 0))
            .alias("pace"),
            avg(ln("plays_per_day"))
            .over(song_window.rangeBetween(-6, 0))
            .alias("week_pace"),
            count("*").over(song_window.rangeBetween(-6, 0)).alias("recent_days"),
            when(
                date_add("run_date", HORIZON_DAYS).isin(run_dates),
                count("*").over(label_window) == 0,
            ).alias("exited"),
        )
    )
    # Decimal sums are order-independent, which keeps the features deterministic across runs.
    mean_exprs = {
        "day_pace": "pace",
        "day_trend": "pace - week_pace",
        "day_size": "log1p(playcount)",
    }
    daily_means = song_stats.groupBy("run_date").agg(
        *[
            F.expr(f"double(avg(CAST({expr} AS decimal(12,6)))) AS {name}")
            for name, expr in mean_exprs.items()
        ]
    )
    return song_stats.join(broadcast(daily_means), "run_date").selectExpr(
        *SONG_DAY_KEYS,
        "exited",
        *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
    )


def train_chart_exit(lake: Lake, chart: DataFrame) -> DataFrame:
    """Fit and save the model as of a week before the latest run date, then evaluate it on the holdout week."""
    run_dates = collect_run_dates(chart)
    train_dates = [
        run_date
        for run_date in run_dates
        if run_date + timedelta(days=HORIZON_DAYS) <= run_dates[-1]
    ]
    features = build_exit_features(chart, train_dates)
    model = LinearModel.fit(features, list(FEATURES), "exited", logistic=True)
    model.save(lake, MODEL_NAME)

    current_songs = (
        filter_valid_songs(filter_run_dates(chart, run_dates[-1:]))
        .selectExpr(*SONG_KEYS, "true AS stayed")
        .distinct()
    )
    predictions = materialize(
        filter_run_dates(features, train_dates[-1:])
        .join(current_songs, list(SONG_KEYS), "left")
        .select(
            *SONG_KEYS,
            col("run_date").alias("cutoff_date"),
            isnull("stayed").alias("exited"),
            model.prediction().alias("exit_probability"),
        )
    )
    report_metrics(
        lake,
        MODEL_NAME,
        compute_classification_metrics(predictions, "exited", "exit_probability"),
    )
    return predictions


def chart_exit_model(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Train and save the chart exit model, and evaluate it on the most recent week.

    Returns one row per song that charted a week before the latest run date, with its ``exit_probability`` as
    of that cutoff and the observed outcome.
    """
    return train_chart_exit(Lake.at(spark, lake_root), load_chart(spark, source))
