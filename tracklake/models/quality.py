"""Compute and report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor

from tracklake.sources.lake import Lake

log = logging.getLogger(__name__)

PROBABILITY_BINS = 10_000


def compute_classification_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> dict:
    """Compute class counts, accuracy and ROC AUC from a single probability histogram of bounded size."""
    histogram = predictions.groupBy(floor(col(probability_col) * PROBABILITY_BINS)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    positives = negatives = correct = 0
    concordant_pairs = 0.0
    for bin_index, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        correct += bin_positives if 2 * bin_index >= PROBABILITY_BINS else bin_negatives
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return {
        "positives": positives,
        "negatives": negatives,
        "accuracy": (
            correct / (positives + negatives) if positives or negatives else None
        ),
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def report_metrics(lake: Lake, model_name: str, metrics: dict) -> None:
    """Log a model's metrics and write them to ``reports/models/<model_name>.json``."""
    log.info("quality of %s: %s", model_name, metrics)
    lake.write_json(f"reports/models/{model_name}.json", metrics)
