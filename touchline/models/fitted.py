"""The result type and evaluation logic shared by all training jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import PROBABILITIES, predicted_class, decode_outcome
from touchline.operators.evaluation import (
    classification_report,
    confusion_matrix,
    evaluate_predictions,
    loss_metrics,
    count_predictions,
)
from touchline.reporting import report_rows
from touchline.scaling.scratch import materialize

NO_TRAINING_DATA_MESSAGE = "There are no complete matches to learn from"


@dataclass(frozen=True)
class Fitted:
    """A trained model, its predictions for all samples, and small evaluation reports keyed by name."""

    model: object
    predictions: DataFrame
    reports: Mapping[str, DataFrame]

    def report(self) -> "Fitted":
        """Display the evaluation reports."""
        for name, report_df in self.reports.items():
            report_rows(name.replace("_", " ").capitalize(), report_df)
        return self


def prepare_training_data(
    df: DataFrame, inputs: Column, num_classes: int, weight: Column | None = None
) -> DataFrame:
    """Select the Spark ML training columns. Label metadata sets the class count so absent classes get a probability."""
    return df.select(
        array_to_vector(inputs).alias("features"),
        F.col("label")
        .cast("double")
        .alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        ),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )


def with_probability(model: Transformer, df: DataFrame, inputs: Column) -> DataFrame:
    """Add a ``probability`` array from a Spark ML classifier: all three outcomes, or only the home win if binary."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(inputs)),
        {model.rawPredictionCol: "", model.predictionCol: ""},
    )
    probability = vector_to_array("probability")
    return scored_df.drop("features").withColumn(
        "probability",
        F.slice(probability, 2, 1) if model.numClasses == 2 else probability,
    )


def probability_columns(num_classes: int = 3) -> list[Column]:
    """Return a named column for each element of the ``probability`` array."""
    names = PROBABILITIES if num_classes == 3 else PROBABILITIES[:1]
    return [F.col("probability")[index].alias(name) for index, name in enumerate(names)]


def count_predictions_by(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate prediction counts, treating each value of ``group_col`` as a separate run."""
    return count_predictions(
        evaluate_predictions(scored_df.withColumnRenamed(group_col, "run_id"))
    )


def evaluate(
    model: object,
    scored_df: DataFrame,
    num_classes: int = 3,
    key: Sequence[str] = ("match_id",),
    **extra_reports: DataFrame
) -> Fitted:
    """Materialize samples with their ``split``, ``label`` and ``probability``, then build predictions and reports."""
    scored_df = materialize(scored_df.select(*key, "split", "label", "probability"))
    actual = F.col("label")
    predicted = predicted_class(F.col("probability"))
    if num_classes == 3:
        actual = decode_outcome(actual)
        predicted = decode_outcome(predicted)
    # Safe to collect: the counts have at most nine rows for each of the three splits.
    counts_df = scored_df.sparkSession.createDataFrame(
        count_predictions_by(scored_df, "split").toArrow()
    ).coalesce(1)
    test_counts_df = counts_df.filter("run_id = 'test'")
    reports = {
        "loss_and_accuracy": loss_metrics(counts_df)
        .withColumnRenamed("run_id", "split")
        .drop("n_classes"),
        "test_confusion_matrix": confusion_matrix(test_counts_df).drop(
            "run_id", "n_classes"
        ),
        "test_classification_report": classification_report(test_counts_df).drop(
            "run_id", "n_classes"
        ),
    }
    predictions = scored_df.select(
        *key,
        "split",
        actual.alias("actual"),
        *probability_columns(num_classes),
        predicted.alias("predicted")
    )
    return Fitted(model, predictions, reports | extra_reports)
