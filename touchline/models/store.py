"""Versioned storage for trained networks, so they can be loaded for scoring in later sessions."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from touchline.functions.outcomes import OUTCOMES
from touchline.models.networks import RecurrentAttention
from touchline.models.recurrent import TrainedNetwork
from touchline.models.sequence import SequenceTask
from touchline.operators import sequences
from touchline.operators.season import SEASON_STATS
from touchline.sources.commit_log import CommitLog


def save_network(spark: SparkSession, model: TrainedNetwork, path: str) -> int:
    """Save everything needed for scoring as the next version under ``path``, and return its zero-based number.

    Each version is plain JSON, is committed atomically, and never overwrites another, even with concurrent writers.
    """
    payload = {
        "task": asdict(model.task),
        "conventions": _encoding_metadata(model.task),
        "network": asdict(model.network),
        "scales": model.scales.tolist(),
        "parameters": model.parameters.tolist(),
    }
    return CommitLog(spark, path).commit(lambda _: payload)


def get_latest_version(spark: SparkSession, path: str) -> int | None:
    """Return the latest version number, or ``None`` if no version exists."""
    return num_versions - 1 if (num_versions := CommitLog(spark, path).size()) else None


def load_network(
    spark: SparkSession, path: str, version: int | None = None
) -> TrainedNetwork:
    """Load the given version, or the latest. Raise ``ValueError`` if its input or label encoding is not the current one."""
    commit_log = CommitLog(spark, path)
    available_versions = range(commit_log.size())
    version = len(available_versions) - 1 if version is None else version
    if version not in available_versions:
        raise FileNotFoundError(
            f"There is no such network at {path}, which holds {len(available_versions)} versions"
        )
    payload = commit_log.read(version)
    task = SequenceTask(**payload["task"])
    if payload["conventions"] != _encoding_metadata(task):
        raise ValueError(
            f"The network at {path} was trained on other inputs or classes: {payload['conventions']}"
        )
    network = RecurrentAttention(**payload["network"])
    return TrainedNetwork(
        task, network, np.array(payload["scales"]), np.array(payload["parameters"])
    )


def _encoding_metadata(task: SequenceTask) -> dict:
    enriched_features = [
        *sequences.ENRICHED_MATCH_FEATURES,
        *SEASON_STATS,
        *sequences.DIFF_STATS,
    ]
    feature_names = (
        enriched_features if task.enriched else list(sequences.MATCH_FEATURES)
    )
    return {
        "matches": sequences.SEQUENCE_LENGTH,
        "entry": feature_names,
        "outcomes": list(OUTCOMES),
    }
