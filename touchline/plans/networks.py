"""Train and save the recurrent network, then reuse it to score requests."""

from pyspark.sql import DataFrame

from touchline.models import recurrent
from touchline.models.sequence import OUTCOME, SequenceTask
from touchline.models.store import load_network, save_network
from touchline.reporting import report


def train_and_save_model(
    matches: DataFrame,
    model_path: str,
    task: SequenceTask = OUTCOME,
    **train_kwargs: object,
) -> int:
    """Train on clean matches, report the evaluation, save the model and return its version."""
    fitted = recurrent.train_recurrent_network(matches, task, **train_kwargs).report()
    version = save_network(matches.sparkSession, fitted.model, model_path)
    report(f"Stored the network as version {version} at {model_path}")
    return version


def score_with_saved_model(
    model_path: str, requests: DataFrame, matches: DataFrame, version: int | None = None
) -> DataFrame:
    """Predict probabilities for each request from a saved model and the current clean matches, without retraining."""
    model = load_network(requests.sparkSession, model_path, version)
    return model.score_requests(requests, model.task.history(matches))
