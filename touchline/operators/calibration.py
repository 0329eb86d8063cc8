"""Calibrate logged probabilities to observed outcome frequencies, correcting the bias from class weights."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_ntz_literal
from touchline.operators.evaluation import RUN_KEY, with_predictions, with_labels
from touchline.scaling.isotonic import interpolate, fit_isotonic_steps
from touchline.scaling.scratch import materialize

_CURVE_KEY = (*RUN_KEY, "class_index")


def calibrate_scores(scores: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per valid score and ``class_index``, with its raw ``probability`` and ``calibrated`` value.

    For each run and class, an isotonic regression is fitted on the labelled scores from before ``cutoff``, which are
    flagged as ``fitted``. All scores in the group are interpolated on that curve; with no fitted scores, ``calibrated``
    is null. A binary score's single probability refers to class 1. A score's calibrated values need not sum to 1.
    """
    is_fitted = (F.col("scored_at") < timestamp_ntz_literal(cutoff)) & (
        F.col("label") < F.col("n_classes")
    )
    class_scores_df = materialize(
        with_predictions(with_labels(scores))
        .filter("n_classes IS NOT NULL")
        .select(
            "score_id",
            *RUN_KEY,
            "label",
            "probability",
            is_fitted.eqNullSafe(True).alias("fitted")
        )
        .distinct()
        .selectExpr(
            "score_id",
            *RUN_KEY,
            "label",
            "fitted",
            "posexplode(probability) AS (place, probability)"
        )
        .withColumn("class_index", F.expr("IF(n_classes = 2, 1, place)"))
        .selectExpr(
            "score_id",
            "class_index",
            *RUN_KEY,
            "fitted",
            "probability",
            "label = class_index AS happened"
        )
    )
    steps_df = materialize(
        fit_isotonic_steps(
            class_scores_df.filter("fitted"), _CURVE_KEY, "probability", "happened"
        )
    )
    return interpolate(
        class_scores_df.drop("happened"),
        steps_df,
        _CURVE_KEY,
        "probability",
        "score_id",
        "calibrated",
    )
