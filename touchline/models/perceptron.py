"""Train Spark ML's multilayer perceptron on large tables using native BLAS, which the JVM usually lacks.

The layers, initial weights, loss and optimizer match Spark ML: sigmoid hidden units, a softmax output, and L-BFGS on
the mean cross-entropy. Every step aggregates over the full training set, and only weights and sums leave the executors.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.fitted import prepare_training_data
from touchline.models.networks import softmax
from touchline.scaling.groups import (
    matrix_to_binary,
    lists_to_matrix,
    from_bytes,
    kept_evenly,
)
from touchline.scaling.sums import sum_over_batches

# Sized so that a batch's activations fit in the CPU cache.
ROW_BATCH_SIZE = 1_000
LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 20

_BLOCK_SCHEMA = pa.schema({"inputs": pa.binary(), "label": pa.int32()})

# The model and its validation loss after each training interval.
TrainingIntervals = Iterator[tuple[MultilayerPerceptronClassificationModel, float]]


def train_in_intervals(
    rows: DataFrame, estimator: MultilayerPerceptronClassifier
) -> TrainingIntervals:
    """Train on materialized rows with ``inputs``, ``label``, ``ticket`` and ``held_back``, ``maxIter`` steps at a time."""
    layers = estimator.getLayers()
    dummy_df = rows.sparkSession.range(1, numPartitions=1).toDF("label")
    dummy_df = prepare_training_data(
        dummy_df, F.array_repeat(F.lit(0.0), layers[0]), layers[-1]
    )
    # With maxIter=0, fitting only initializes the weights, or wraps the supplied weights in a model.
    model_factory = estimator.copy({estimator.maxIter: 0})
    pack_inputs = F.arrow_udf(
        lambda inputs: matrix_to_binary(lists_to_matrix(inputs).astype(np.float32)),
        "binary",
    )
    with kept_evenly(
        rows.withColumn("inputs", pack_inputs("inputs")), "ticket", in_blocks
    ) as blocks:
        train_df, validation_df = blocks.filter("NOT held_back"), blocks.filter(
            "held_back"
        )
        if not 0 < validation_df.count() < blocks.count():
            train_df = validation_df = blocks
        weights = model_factory.fit(dummy_df).weights.toArray()
        steps = minimize(partial(loss_and_gradient, train_df, layers), weights)
        while True:
            *_, weights = weights, *islice(steps, estimator.getMaxIter())
            model = model_factory.setInitialWeights(Vectors.dense(weights)).fit(
                dummy_df
            )
            yield model, loss_and_gradient(validation_df, layers, weights)[0]


def in_blocks(rows: DataFrame) -> DataFrame:
    """Serialize rows with packed ``inputs`` into blocks grouped by ``held_back``, to reduce Spark's per-row overhead."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_validation in (False, True):
                subset = (
                    batch.filter(pc.equal(batch["held_back"], is_validation))
                    .select(_BLOCK_SCHEMA.names)
                    .cast(_BLOCK_SCHEMA)
                )
                for start in range(0, len(subset), ROW_BATCH_SIZE):
                    block = subset.slice(start, ROW_BATCH_SIZE).serialize().to_pybytes()
                    yield pa.record_batch(
                        {"block": [block], "held_back": [is_validation]}
                    )

    return rows.mapInArrow(serialize_blocks, "block binary, held_back boolean")


def loss_and_gradient(
    blocks: DataFrame, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy over blocks from :func:`in_blocks`, and its gradient with respect to the weights."""
    compute_block_sums = partial(batch_sums, layers, weights.astype(np.float32))

    def sum_blocks(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            compute_block_sums(
                pa.ipc.read_record_batch(block.as_buffer(), _BLOCK_SCHEMA)
            )
            for block in batch["block"]
        )

    sums = sum_over_batches(blocks.select("block"), sum_blocks, 2 + len(weights))
    return sums[1] / sums[0], sums[2:] / sums[0]


def batch_sums(
    layers: Sequence[int], weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return a batch's row count, total loss and gradient. Each layer's weights are one row per input, then the biases."""
    end_offsets = np.cumsum(
        [(num_inputs + 1) * units for num_inputs, units in pairwise(layers)]
    )
    matrices = [
        layer_weights.reshape(-1, units)
        for layer_weights, units in zip(np.split(weights, end_offsets), layers[1:])
    ]
    inputs = from_bytes(batch["inputs"], weights.dtype)
    labels = batch["label"].to_numpy()
    loss = 0.0
    gradients = [np.zeros(matrix.shape) for matrix in matrices]
    for start in range(0, len(batch), ROW_BATCH_SIZE):
        activations = [inputs[start : start + ROW_BATCH_SIZE]]
        for matrix in matrices[:-1]:
            activations.append(_sigmoid_layer(activations[-1], matrix))
        # Transpose to one column per sample, since NumPy is slow to reduce along a short last axis.
        probs = softmax(
            matrices[-1][:-1].T @ activations[-1].T + matrices[-1][-1, :, None], axis=0
        )
        target_indices = labels[start : start + ROW_BATCH_SIZE], np.arange(
            len(activations[0])
        )
        loss -= np.log(np.maximum(probs[target_indices], 1e-12)).sum(dtype=float)
        probs[target_indices] -= 1
        errors = probs.T
        for layer in reversed(range(len(matrices))):
            gradients[layer][:-1] += activations[layer].T @ errors
            gradients[layer][-1] += errors.sum(axis=0)
            if layer:
                errors = errors @ matrices[layer][:-1].T
                errors *= activations[layer]
                errors *= np.subtract(1, activations[layer], out=activations[layer])
    return np.concatenate([len(batch), loss, *gradients], axis=None)


def _sigmoid_layer(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Apply a dense sigmoid layer, computing the activation in place as ``0.5 * tanh(z / 2) + 0.5``."""
    half_weights = 0.5 * matrix
    activations = inputs @ half_weights[:-1]
    activations += half_weights[-1]
    np.tanh(activations, out=activations)
    activations *= 0.5
    activations += 0.5
    return activations


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each L-BFGS iterate until the gradient is zero or the line search cannot satisfy the Wolfe conditions."""
    (loss, gradient), history = objective(point), deque(maxlen=LBFGS_HISTORY_SIZE)
    while gradient.any():
        direction = -_two_loop_recursion(gradient, history)
        slope = gradient @ direction
        lower_bound = 0.0
        step_size = 1.0
        upper_bound = np.inf
        for _ in range(MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(point + step_size * direction)
            if not new_loss < loss + 1e-4 * step_size * slope:
                upper_bound = step_size
            elif new_gradient @ direction < 0.9 * slope:
                lower_bound = step_size
            else:
                break
            step_size = min(2 * step_size, (lower_bound + upper_bound) / 2)
        else:
            return
        history.append((step_size * direction, new_gradient - gradient))
        point = point + step_size * direction
        loss = new_loss
        gradient = new_gradient
        yield point


def _two_loop_recursion(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient from past steps and gradient differences (Nocedal 1980)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    estimate, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ estimate / (step @ grad_diff))
        estimate = estimate - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    estimate = estimate * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        estimate = estimate + (alpha - grad_diff @ estimate / (step @ grad_diff)) * step
    return estimate
