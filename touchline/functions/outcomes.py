"""Match outcome labels, label encoding, and column functions for class probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import translate

# Values of winning_team in class index order, and the corresponding probability names.
OUTCOMES = ("home", "guest", "draw")
PROBABILITIES = ("home_win", "away_win", "draw")
# Class labels for a binary model that predicts whether the home team wins.
BINARY_OUTCOMES = ("not_home", "home")


def encode_outcome(outcome: Column, classes: Sequence[str] = OUTCOMES) -> Column:
    """Return the zero-based index of an outcome in ``classes``, or null for an unknown value."""
    return translate(outcome, {name: code for code, name in enumerate(classes)})


def decode_outcome(code: Column, classes: Sequence[str] = OUTCOMES) -> Column:
    """Return the outcome for a class index. Inverse of :func:`encode_outcome`."""
    return F.get(F.lit(list(classes)), code)


def class_count(probability: Column) -> Column:
    """Return the number of classes: 2 for one valid probability, 3 for three, and null otherwise."""
    first_valid, second_valid, third_valid = (
        F.get(probability, index).between(0.0, 1.0) for index in range(3)
    )
    size = F.array_size(probability)
    return F.when((size == 1) & first_valid, 2).when(
        (size == 3) & first_valid & second_valid & third_valid, 3
    )


def predicted_class(probability: Column) -> Column:
    """Return the argmax, taking the first index on ties. A single probability predicts class 1 if above 0.5."""
    binary = (F.get(probability, 0) > 0.5).cast("int")
    multiclass = (F.array_position(probability, F.array_max(probability)) - 1).cast(
        "int"
    )
    return F.when(F.array_size(probability) == 1, binary).otherwise(multiclass)


def softmax(scores: str) -> Column:
    """Compute the softmax of the array column named by ``scores``."""
    return F.expr(
        f"transform({scores}, own -> 1 / aggregate({scores}, 0D, (sum, other) -> sum + exp(other - own)))"
    )


def cross_entropy(probability: Column, label: Column) -> Column:
    """Compute the negative log probability of ``label``, clipping the probability to a minimum of 1e-12."""
    positive_prob = F.get(probability, 0)
    binary_prob = F.when(label == 1, positive_prob).otherwise(1 - positive_prob)
    label_prob = F.when(F.array_size(probability) == 1, binary_prob).otherwise(
        F.get(probability, label)
    )
    return -F.log(F.greatest(label_prob, F.lit(1e-12)))
