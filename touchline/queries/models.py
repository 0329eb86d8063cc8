"""Queries that prepare samples, train outcome models and score requests."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import (
    recurrent,
    resampling,
    samples,
    sequence,
    splits,
    tabular,
    tuning,
)
from touchline.operators import labels
from touchline.plans.networks import score_with_saved_model, train_and_save_model
from touchline.queries.records import complete_matches
from touchline.scaling.hashed_neighbors import hashed_neighbors
from touchline.scaling.scratch import materialize, scratch_path
from touchline.sources.tables import read_table


def _read_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_history")


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        complete_matches(spark, data_dir).select("match_id", "winning_team")
    )


def _fit_and_score(
    task: sequence.SequenceTask, spark: SparkSession, data_dir: str
) -> DataFrame:
    history = task.history(_read_match_history(spark, data_dir))
    model = sequence.fit(task, task.samples(history))
    return sequence.score_requests(
        task, model, read_table(spark, data_dir, "prediction_requests"), history
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 32 model features and the target for each match where none are missing."""
    return samples.model_table(complete_matches(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each model feature by outcome."""
    return samples.feature_quantiles(model_table(spark, data_dir))


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete match's outcome in every label encoding the models use."""
    return labels.encode_outcome_labels(complete_matches(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome frequencies and the weights that offset class imbalance."""
    return labels.class_weights(complete_matches(spark, data_dir))


def random_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Randomly split the complete matches, holding out 20% for testing."""
    return splits.random_split(_load_outcomes(spark, data_dir), seed)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Split the complete matches into training, validation and test sets, stratifying the test set by outcome."""
    return splits.stratified_split(_load_outcomes(spark, data_dir), seed=seed)


def undersample_class(
    spark: SparkSession, data_dir: str, outcome: str = "guest", count: int = 150
) -> DataFrame:
    """Return the complete matches with the ``outcome`` class randomly undersampled to ``count`` rows."""
    return resampling.undersample_class(_load_outcomes(spark, data_dir), outcome, count)


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbors of each minority-class match."""
    return resampling.minority_neighbors(materialize(model_table(spark, data_dir)))


def minority_neighbors_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`minority_neighbors` with LSH, using enough hash tables to reach a measured recall of 0.95."""
    return resampling.minority_neighbors(
        materialize(model_table(spark, data_dir)), search=hashed_neighbors
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic feature rows to oversample the minority class."""
    return resampling.oversample_minority(materialize(model_table(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model features using statistics from the training split only."""
    dataset = tabular.split_samples(_read_match_history(spark, data_dir))
    scaled = samples.standardized(dataset.filter("split = 'train'"))
    return dataset.select("match_id", "split", "features", scaled.alias("scaled"))


def tree_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities with a random forest trained on the balanced model table."""
    return (
        tabular.train_forest(_read_match_history(spark, data_dir)).report().predictions
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by random forest feature importance."""
    forest = tabular.fit_forest(
        tabular.split_samples(_read_match_history(spark, data_dir))
    )
    return tabular.feature_importance(spark, forest.featureImportances.toArray())


def tune_trees_job(
    spark: SparkSession, data_dir: str, depths: tuple[int, ...] = tuning.DEPTHS
) -> DataFrame:
    """Return cross-validation results for each tree depth. Also refit the best forest and report its test metrics."""
    return (
        tuning.tune_forest(_read_match_history(spark, data_dir), depths)
        .report()
        .reports["cross_validation"]
    )


def boosted_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on the balanced model table, rank the features and return outcome probabilities."""
    return (
        tabular.train_boosted_trees(_read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def dense_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities with a feed-forward network trained on the balanced, scaled model table."""
    return (
        tabular.train_dense_network(_read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def resampled_training_job(
    spark: SparkSession, data_dir: str, outcome: str = "guest", count: int = 150
) -> DataFrame:
    """Like :func:`dense_outcome_job`, but also undersample ``outcome`` and tag each real or synthetic row's split."""
    return (
        tabular.train_on_resampled(
            _read_match_history(spark, data_dir), (outcome, count)
        )
        .report()
        .predictions
    )


def home_win_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability with a model trained on both teams' last ten matches."""
    return (
        sequence.train(sequence.HOME_WIN, _read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def outcome_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities from both teams' last ten matches, training with balanced class weights."""
    return (
        sequence.train(sequence.OUTCOME, _read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def enriched_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities with a model trained on sequences enriched with form and standings."""
    return (
        sequence.train(sequence.ENRICHED_OUTCOME, _read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def recurrent_attention_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run distributed training of a recurrent network with attention and return outcome probabilities."""
    return (
        recurrent.train_recurrent_network(_read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def deep_recurrent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`recurrent_attention_fit`, but with two bidirectional 64-unit layers and dropout."""
    return (
        recurrent.train_recurrent_network(
            _read_match_history(spark, data_dir), **recurrent.DEEP
        )
        .report()
        .predictions
    )


def stored_network_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a network, then predict outcome probabilities for each request."""
    path = scratch_path(spark, "networks")
    train_and_save_model(_read_match_history(spark, data_dir), path)
    return score_with_saved_model(
        path,
        read_table(spark, data_dir, "prediction_requests"),
        _read_match_history(spark, data_dir),
    )


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and accuracy of the enriched sequence model over 50 epochs."""
    return recurrent.training_curve(_read_match_history(spark, data_dir))


def sequence_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities with a linear baseline fitted to convergence on all sequences."""
    return (
        sequence.train_linear_baseline(_read_match_history(spark, data_dir))
        .report()
        .predictions
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each year's outcome probabilities with a model trained only on earlier years (walk-forward backtest)."""
    return sequence.backtest(_read_match_history(spark, data_dir)).report().predictions


def score_requests_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each request."""
    return _fit_and_score(sequence.HOME_WIN, spark, data_dir)


def score_requests_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for each request."""
    return _fit_and_score(sequence.OUTCOME, spark, data_dir)


def score_requests_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities with the enriched model for each request where both teams are known."""
    return _fit_and_score(sequence.ENRICHED_OUTCOME, spark, data_dir)
