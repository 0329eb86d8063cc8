"""Outcome models on match history sequences: training, request scoring and yearly backtesting.

The models are logistic regressions, which Spark trains across the cluster and scores inside the JVM.
:mod:`touchline.models.recurrent` trains a neural network on the same sequences.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import translate
from touchline.functions.outcomes import OUTCOMES, decode_outcome
from touchline.models.fitted import (
    NO_TRAINING_DATA_MESSAGE,
    Fitted,
    evaluate,
    probability_columns,
    count_predictions_by,
    prepare_training_data,
    with_probability,
)
from touchline.models.splits import SEED, stratify
from touchline.operators import sequences
from touchline.operators.cleaning import drop_incomplete_rows
from touchline.operators.evaluation import loss_metrics
from touchline.operators.features import (
    build_complete_features,
    select_complete_results,
)
from touchline.operators.season import SEASON_STATS
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import max_file_source_bytes
from touchline.session import session_settings
from touchline.sources.files import list_completed_folders

# The L2 penalty is regParam / 2 times the sum of squared coefficients. The models apply it to standardized
# inputs and stop once the loss plateaus; the baseline uses unscaled inputs and runs to full convergence.
MODEL_PARAMS = {"regParam": 0.1, "tol": 1e-4}
BASELINE_PARAMS = {
    "regParam": 0.01,
    "tol": 1e-12,
    "maxIter": 1_000,
    "standardization": False,
}
MAX_CONCURRENT_FITS = 4
# Spark ML expands samples to about 20x their on-disk size, so limit each task's input to this many bytes.
SPLIT_BYTES = 8 * 2**20
# Maximum samples per file, regardless of compression ratio. Training runs a task for each file.
GROUP_ROWS = 200_000


class Samples(NamedTuple):
    """Materialized ``rows`` with ``inputs``, ``label`` and a stratified ``split``, plus the class weights."""

    rows: DataFrame
    class_weights: dict[int, float]


@dataclass(frozen=True)
class SequenceTask:
    """A prediction task on plain or enriched sequences: home win or not (2 ``classes``), or the match outcome (3)."""

    classes: int
    enriched: bool = False

    def history(self, matches: DataFrame, is_reused: bool = True) -> DataFrame:
        """Return the source rows for the sequences, materialized unless they are a simple filter used only once."""
        history_df = (
            build_complete_features(matches)
            if self.enriched
            else select_complete_results(matches)
        )
        return materialize(history_df) if is_reused or self.enriched else history_df

    def inputs(self) -> Column:
        """Flatten sequence ``x`` into one array. Features repeated across a team's entries are included only once."""
        if not self.enriched:
            return F.flatten("x")
        seq_len = sequences.SEQUENCE_LENGTH
        match_width = len(sequences.ENRICHED_MATCH_FEATURES)
        season_width = len(SEASON_STATS)
        slices = [
            f"slice(x[{index}], 1, {match_width})" for index in range(2 * seq_len)
        ]
        slices += [
            f"slice(x[{index}], {match_width + 1}, {season_width})"
            for index in (0, seq_len)
        ]
        slices += [
            f"slice(x[0], {match_width + season_width + 1}, {len(sequences.DIFF_STATS)})"
        ]
        return F.expr(f"concat({', '.join(slices)})")

    def samples(
        self, history: DataFrame, seed: int = SEED, inputs: Column | None = None
    ) -> Samples:
        """Build one sample per match. Class weights are balanced on non-test rows for three classes, and equal for two."""
        sequences_df = (
            sequences.build_enriched_sequences(history)
            if self.enriched
            else sequences.build_match_sequences(history)
        )
        label = F.col("label") if self.classes == 3 else F.expr("int(label <=> 0)")
        inputs = self.inputs() if inputs is None else inputs
        samples_df = _materialize_samples(
            sequences_df.select(
                "match_id", inputs.alias("inputs"), label.alias("label")
            )
        )
        split_df, class_counts = stratify(samples_df, "label", seed)
        class_weights = balanced_weights(class_counts)
        return Samples(
            split_df,
            class_weights if self.classes == 3 else dict.fromkeys(class_weights, 1.0),
        )


HOME_WIN = SequenceTask(classes=2)
OUTCOME = SequenceTask(classes=3)
ENRICHED_OUTCOME = SequenceTask(classes=3, enriched=True)


def balanced_weights(class_counts: Mapping[int | None, int]) -> dict[int, float]:
    """Compute class weights that give each outcome a third of the total. Raise ``ValueError`` for any other label."""
    if not class_counts:
        raise ValueError(NO_TRAINING_DATA_MESSAGE)
    if invalid_count := sum(
        count
        for label, count in class_counts.items()
        if label not in range(len(OUTCOMES))
    ):
        raise ValueError(
            f"{invalid_count} matches have a winning_team other than {', '.join(OUTCOMES)}"
        )
    return {
        label: sum(class_counts.values()) / (len(OUTCOMES) * count)
        for label, count in class_counts.items()
    }


def fit(task: SequenceTask, samples: Samples) -> LogisticRegressionModel:
    """Fit a model on the training split of a task's samples."""
    return _fit_logistic_regression(
        samples.rows.filter("split = 'train'"), task.classes, samples.class_weights
    )


def train(task: SequenceTask, matches: DataFrame, seed: int = SEED) -> Fitted:
    """Train and evaluate a model on cleaned matches."""
    samples = task.samples(task.history(matches, is_reused=False), seed)
    model = fit(task, samples)
    return evaluate(
        model, with_probability(model, samples.rows, F.col("inputs")), task.classes
    )


def load_or_fit(
    task: SequenceTask, history: DataFrame, path: str
) -> LogisticRegressionModel:
    """Load the model saved under ``path``. If there is no complete save, fit one on ``history`` and save it."""
    if model_dirs := list_completed_folders(
        history.sparkSession, path, marker="data/_SUCCESS"
    ):
        return LogisticRegressionModel.load(f"{path}/{model_dirs[0]}")
    model = fit(task, task.samples(history))
    model.save(f"{path}/{uuid.uuid4().hex}")
    return model


def score_requests(
    task: SequenceTask,
    model: LogisticRegressionModel,
    requests: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Score requests with a logistic regression model. See :func:`request_probabilities`."""
    inputs = F.coalesce(task.inputs(), F.array_repeat(F.lit(0.0), model.numFeatures))
    return request_probabilities(
        task, requests, history, lambda df: with_probability(model, df, inputs)
    )


def request_probabilities(
    task: SequenceTask,
    requests: DataFrame,
    history: DataFrame,
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Predict probabilities for every requested matchup. ``score`` adds each row's ``probability`` using only ``x``.

    With plain sequences, unknown teams are scored on padding. With enriched sequences, their probabilities are null.
    """
    probability_cols = probability_columns(task.classes)
    if not task.enriched:
        scored_df = score(sequences.build_request_sequences(requests, history))
        return scored_df.select(
            "request_id", "home_matches", "guest_matches", *probability_cols
        )
    scored_df = score(sequences.build_enriched_request_sequences(requests, history))
    return scored_df.withColumn(
        "probability", F.expr("IF(scorable, probability, NULL)")
    ).select("request_id", "scorable", *probability_cols)


def train_linear_baseline(matches: DataFrame) -> Fitted:
    """Fit a baseline on all plain sequences, unscaled and with balanced class weights, to the unique minimum."""
    samples = _build_flat_samples(matches)
    class_weights = balanced_weights(_count_by_class(samples))
    if missing_outcomes := [
        name for label, name in enumerate(OUTCOMES) if label not in class_weights
    ]:
        raise ValueError(f"No match has the outcome {' or '.join(missing_outcomes)}")
    model = _fit_logistic_regression(
        samples, len(OUTCOMES), class_weights, **BASELINE_PARAMS
    )
    coefficients = {
        "term": ["intercept", *(f"x{index + 1}" for index in range(model.numFeatures))]
    }
    for name, intercept, slopes in zip(
        OUTCOMES, model.interceptVector, model.coefficientMatrix.toArray()
    ):
        coefficients[name] = [intercept, *slopes]
    summary = {
        "iterations": [model.summary.totalIterations],
        "loss": model.summary.objectiveHistory[-1:],
    }
    reports = {"coefficients": coefficients, "final_loss": summary}
    return Fitted(
        model,
        with_probability(model, samples, F.col("inputs")).select(
            "match_id", "label", *probability_columns()
        ),
        {
            name: matches.sparkSession.createDataFrame(pa.table(columns))
            for name, columns in reports.items()
        },
    )


def backtest(matches: DataFrame) -> Fitted:
    """Score each year with a model fitted on all prior years, once they cover every outcome. Models are keyed by year."""
    samples = _build_flat_samples(
        matches.withColumn("year", F.year("match_date")), "year"
    )
    prior_counts = _count_by_class_before_each_year(samples)

    @inheritable_thread_target(matches.sparkSession)
    def fit_on_prior_years(year: int) -> LogisticRegressionModel:
        return _fit_logistic_regression(
            samples.filter(F.col("year") < year),
            len(OUTCOMES),
            balanced_weights(prior_counts[year]),
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        models = dict(zip(prior_counts, pool.map(fit_on_prior_years, prior_counts)))
    scored = [
        with_probability(
            model, samples.filter(F.col("year") == year), F.col("inputs")
        ).withColumn("train_rows", F.lit(prior_counts[year].total()))
        for year, model in models.items()
    ]
    empty_df = samples.limit(0).selectExpr(
        "*", "0L AS train_rows", "array(0D) AS probability"
    )
    scored = materialize(reduce(DataFrame.unionByName, scored, empty_df).drop("inputs"))
    yearly_metrics = (
        loss_metrics(count_predictions_by(scored, "year"))
        .withColumnRenamed("run_id", "year")
        .orderBy("year")
    )
    actual = decode_outcome(F.col("label")).alias("actual")
    predictions = scored.select(
        "match_id", "year", "train_rows", actual, *probability_columns()
    )
    return Fitted(
        models, predictions, {"loss_and_accuracy": yearly_metrics.drop("n_classes")}
    )


def _build_flat_samples(matches: DataFrame, *keep: str) -> DataFrame:
    sequences_df = sequences.build_match_sequences(
        drop_incomplete_rows(matches), keep=keep
    )
    return _materialize_samples(
        sequences_df.selectExpr("match_id", "x_flat AS inputs", "label", *keep)
    )


def _materialize_samples(samples: DataFrame) -> DataFrame:
    return materialize(samples, maxRecordsPerFile=GROUP_ROWS, compression="zstd")


def _count_by_class(samples: DataFrame) -> dict[int | None, int]:
    return dict(samples.groupBy("label").count().collect())


def _count_by_class_before_each_year(samples: DataFrame) -> dict[int, Counter]:
    """Return the cumulative class counts before each year, only for years whose prior data covers every outcome."""
    yearly_counts = samples.groupBy("year", "label").count().collect()
    prior_counts, running_counts = {}, Counter()
    for year, rows in groupby(
        sorted(yearly_counts, key=itemgetter("year")), itemgetter("year")
    ):
        if len(running_counts) >= len(OUTCOMES):
            prior_counts[year] = running_counts.copy()
        running_counts.update({label: count for _, label, count in rows})
    return prior_counts


def _fit_logistic_regression(
    samples: DataFrame, classes: int, class_weights: Mapping[int, float], **overrides
) -> LogisticRegressionModel:
    estimator = LogisticRegression(weightCol="weight", **(MODEL_PARAMS | overrides))
    spark = samples.sparkSession
    min_partitions = max(
        spark.sparkContext.defaultParallelism,
        len(samples.inputFiles()) + max_file_source_bytes(samples) // SPLIT_BYTES,
    )
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    ):
        return estimator.fit(
            prepare_training_data(
                samples,
                F.col("inputs"),
                classes,
                translate(F.col("label"), class_weights),
            )
        )
