"""Queries that evaluate the probabilities logged by model runs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import calibration, evaluation
from touchline.reporting import report_rows
from touchline.scaling.scratch import scratch_path
from touchline.sources.tables import overwrite_table, read_table

CALIBRATION_CUTOFF = datetime(2024, 7, 1)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _tally_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_logged_predictions(_read_scores(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert true labels to zero-based class indices. Runs with invalid labels are logged and get null labels."""
    scores = _read_scores(spark, data_dir)
    path = scratch_path(spark, "invalid-runs")
    invalid_labels = overwrite_table(evaluation.find_invalid_labels(scores), path)
    report_rows(
        f"Labels of invalid runs, all listed in {path}",
        invalid_labels.orderBy(*invalid_labels.columns),
        logging.WARNING,
    )
    return evaluation.normalize_labels(scores)


def decide_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the predicted class from each score's probabilities."""
    return evaluation.predict_outcomes(_read_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return evaluation.confusion_matrix(_tally_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, plus accuracy and averages."""
    return evaluation.classification_report(_tally_scores(spark, data_dir))


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy (unweighted and class-weighted) and accuracy for each run."""
    return evaluation.loss_metrics(_tally_scores(spark, data_dir))


def calibrate_scores_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = CALIBRATION_CUTOFF
) -> DataFrame:
    """Calibrate logged probabilities with isotonic regression fitted on each run's scores before ``cutoff``."""
    return calibration.calibrate_scores(_read_scores(spark, data_dir), cutoff)


def accuracy_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracy per competition and year with a baseline that always predicts a home win."""
    return evaluation.accuracy_by_competition(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "match_history")
    )
