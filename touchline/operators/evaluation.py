"""Evaluation of logged probabilities: label validation, predictions, confusion matrices, reports and losses.

The metrics are derived from aggregated prediction counts, which have at most nine rows per run and class count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.outcomes import (
    BINARY_OUTCOMES,
    class_count,
    cross_entropy,
    predicted_class,
    decode_outcome,
)
from touchline.scaling.joins import lookup_join
from touchline.scaling.look_back import LookBackSpec

RUN_KEY = ("run_id", "n_classes")


def label_status(scores: DataFrame) -> DataFrame:
    """Classify each run's labels: ``shifted`` if exactly 1, 2 and 3, ``kept`` if all are 0 to 2, else ``invalid``."""
    status_expr = """CASE WHEN min(y_true) = 1 AND max(y_true) = 3 AND bool_or(y_true = 2) THEN 'shifted'
                     WHEN min(y_true) < 0 OR max(y_true) > 2 THEN 'invalid' ELSE 'kept' END"""
    return scores.groupBy("run_id").agg(F.expr(status_expr).alias("label_status"))


def find_invalid_labels(scores: DataFrame) -> DataFrame:
    """Return the labels found in invalid runs, one row per run and label."""
    run_labels = (
        scores.filter("y_true IS NOT NULL").select("run_id", "y_true").distinct()
    )
    return lookup_join(
        run_labels,
        label_status(run_labels).filter("label_status = 'invalid'"),
        ["run_id"],
        "left_semi",
    )


def with_labels(scores: DataFrame) -> DataFrame:
    """Add the run's ``label_status`` and the zero-based true class as ``label``, which is null in invalid runs."""
    label = F.expr(
        "CASE label_status WHEN 'kept' THEN y_true WHEN 'shifted' THEN y_true - 1 END"
    )
    return lookup_join(scores, label_status(scores), ["run_id"], "inner").withColumn(
        "label", label
    )


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add ``n_classes``, the ``predicted`` class and its ``outcome``; all are null for invalid probabilities."""
    probability = F.col("probability")
    n_classes = F.col("n_classes")
    predicted = F.col("predicted")
    outcome = F.when(
        n_classes == 2, decode_outcome(predicted, BINARY_OUTCOMES)
    ).otherwise(decode_outcome(predicted))
    return (
        scores.withColumn("n_classes", class_count(probability))
        .withColumn(
            "predicted", F.when(n_classes.isNotNull(), predicted_class(probability))
        )
        .withColumn("outcome", outcome)
    )


def normalize_labels(scores: DataFrame) -> DataFrame:
    """Return deduplicated scores with the columns added by :func:`with_labels`."""
    return (
        with_labels(scores)
        .select("score_id", "run_id", "label_status", "label")
        .distinct()
    )


def predict_outcomes(scores: DataFrame) -> DataFrame:
    """Return deduplicated scores with the columns added by :func:`with_predictions`."""
    return (
        with_predictions(scores)
        .select("score_id", *RUN_KEY, "predicted", "outcome")
        .distinct()
    )


def evaluate_predictions(labelled_scores: DataFrame) -> DataFrame:
    """Add the prediction and ``loss``, keeping only rows with valid probabilities and an in-range ``label``."""
    loss = cross_entropy(F.col("probability"), F.col("label"))
    return (
        with_predictions(labelled_scores)
        .filter("label < n_classes")
        .withColumn("loss", loss)
    )


def count_predictions(predictions: DataFrame) -> DataFrame:
    """Count the ``scores`` and sum their ``loss`` per run, true ``label`` and ``predicted`` class."""
    return predictions.groupBy(*RUN_KEY, "label", "predicted").agg(
        F.count("*").alias("scores"), F.sum("loss").alias("loss")
    )


def count_logged_predictions(scores: DataFrame) -> DataFrame:
    """Compute prediction counts from a score log after normalizing labels and deduplicating scores."""
    return count_predictions(
        evaluate_predictions(with_labels(scores))
        .select("score_id", *RUN_KEY, "label", "predicted", "loss")
        .distinct()
    )


def confusion_matrix(prediction_counts: DataFrame) -> DataFrame:
    """Return each run's count for every pair of true and predicted class, including zeros."""
    return (
        prediction_counts.groupBy(*RUN_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(label * n_classes + predicted, scores))) AS counts"
            )
        )
        .selectExpr("*", "explode(sequence(0, n_classes * n_classes - 1)) AS cell")
        .selectExpr(
            *RUN_KEY,
            "int(cell DIV n_classes) AS label",
            "cell % n_classes AS predicted",
            "coalesce(counts[cell], 0) AS scores",
        )
    )


def classification_report(prediction_counts: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages.

    Division by zero yields 0.
    """
    class_metrics = (
        prediction_counts.withColumn(
            "class", F.expr("explode(sequence(0, n_classes - 1))")
        )
        .repartition(*RUN_KEY)
        .groupBy(*RUN_KEY, "class")
        .agg(
            F.expr("sum(IF(label = class, scores, 0)) AS support"),
            F.expr("sum(IF(predicted = class, scores, 0)) AS calls"),
            F.expr("sum(IF(label = class AND predicted = class, scores, 0)) AS hits"),
        )
        .selectExpr(
            "*",
            "hits / greatest(calls, 1) AS precision",
            "hits / greatest(support, 1) AS recall",
            "2 * hits / greatest(calls + support, 1) AS f1",
        )
    )

    def build_entry(name_expr: str, metric_template: str, support_expr: str) -> Column:
        metrics_sql = ", ".join(
            f"{metric_template.format(metric)} AS {metric}"
            for metric in ("precision", "recall", "f1")
        )
        return F.expr(
            f"struct({name_expr} AS entry, {metrics_sql}, {support_expr} AS support)"
        )

    summaries = F.array(
        build_entry("'accuracy'", "sum(hits) / sum(support)", "sum(support)"),
        build_entry("'macro avg'", "avg({})", "sum(support)"),
        build_entry(
            "'weighted avg'", "sum({} * support) / sum(support)", "sum(support)"
        ),
    )
    entries = F.concat(
        F.collect_list(build_entry("string(class)", "{}", "support")), summaries
    )
    return (
        class_metrics.groupBy(*RUN_KEY)
        .agg(entries.alias("entries"))
        .select(*RUN_KEY, F.inline("entries"))
    )


def loss_metrics(prediction_counts: DataFrame) -> DataFrame:
    """Compute log loss, class-balanced log loss and accuracy per run."""
    return (
        prediction_counts.repartition(*RUN_KEY)
        .withColumn(
            "support", F.sum("scores").over(Window.partitionBy(*RUN_KEY, "label"))
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("scores").alias("scores"),
            F.expr("sum(loss) / sum(scores) AS log_loss"),
            F.expr("sum(loss / support) / sum(scores / support) AS weighted_log_loss"),
            F.expr("sum(IF(label = predicted, scores, 0)) / sum(scores) AS accuracy"),
        )
    )


def area_under_roc(
    df: DataFrame, group_columns: Sequence[str], score: Column, is_positive: Column
) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. It is null unless both classes are present."""
    count_exprs = F.count_if(is_positive).alias("positives"), F.count_if(
        ~is_positive
    ).alias("negatives")
    counts_by_score = df.groupBy(*group_columns, score.alias("score")).agg(*count_exprs)
    cumulative_counts = LookBackSpec(
        group_columns, ["score"], totals={"below": F.col("negatives")}
    ).over(counts_by_score, is_costly=True)
    auc_expr = "try_divide(sum(positives * (below + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
    return cumulative_counts.groupBy(*group_columns).agg(F.expr(auc_expr))


def accuracy_by_competition(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute three-class accuracy per competition and year, with the baseline of always predicting a home win."""
    predictions = (
        with_predictions(scores)
        .filter("n_classes = 3")
        .select("score_id", "run_id", "match_id", "outcome")
        .distinct()
    )
    return (
        predictions.join(matches.filter("winning_team IS NOT NULL"), "match_id")
        .groupBy("competition", F.year("match_date").alias("year"))
        .agg(
            F.count("*").alias("scores"),
            F.count_distinct("run_id").alias("runs"),
            F.expr("count_if(outcome = winning_team) / count(*) AS accuracy"),
            F.expr("count_if(winning_team = 'home') / count(*) AS home_share"),
        )
    )
