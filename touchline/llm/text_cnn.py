"""A small convolutional text classifier based on Kim (2014): hashed embeddings, multiple filter widths, max pooling.

Each word is hashed in full and by its prefixes, so inflected forms share parameters. Max pooling propagates gradients
to only a few words per text, so finding the informative words would take a very large training set. The embeddings
use a softmax gradient instead, which initially covers all words and concentrates as some become more salient.
"""

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.batches import to_list_array
from touchline.llm.chunks import ChunkedEncoder

STEM_LENGTHS = (4, 6)
HASHES_PER_WORD = 1 + len(STEM_LENGTHS)
# Bucket b is reserved for hash index b % HASHES_PER_WORD.
NUM_BUCKETS = HASHES_PER_WORD * 2**26
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
# Keep each filter's top k activations, to distinguish one isolated match from several.
POOL_TOP_K = 3

# Hashes that occur in fewer texts get no embedding, since they would only lead to overfitting.
MIN_DOC_FREQUENCY = 3
EPOCHS = 4
MIN_STEPS = 300
BATCH_SIZE = 32
# Filters, output weights and bias use Adam. Embeddings use Adagrad, with accumulators initialized to EMBEDDING_FLOOR.
LEARNING_RATES = (0.002, 0.002, 0.05)
WEIGHT_DECAY = 1e-3
EMBEDDING_LEARNING_RATE = 0.05
EMBEDDING_FLOOR = 1.0

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORD_PATTERN = re.compile(r"\w+")
# Dot products of values quantized to this step are exact, so a text's score is independent of its batch position.
_QUANTIZATION_STEP = 2.0**-8
_WINDOW_BATCH_SIZE = 2**15


def word_hashes(chunks: list[str]) -> pa.LargeListArray:
    """Return a flat list of hash buckets for each chunk, with ``HASHES_PER_WORD`` consecutive entries per word."""
    words = [_WORD_PATTERN.findall(chunk.casefold()) for chunk in chunks]
    flat_words = [word for chunk_words in words for word in chunk_words]
    hashes = [
        [zlib.crc32(word[:prefix_length].encode()) for word in flat_words]
        for prefix_length in (None, *STEM_LENGTHS)
    ]
    buckets = (
        HASHES_PER_WORD * np.array(hashes, dtype=np.int64).T
        + np.arange(HASHES_PER_WORD)
    ) % NUM_BUCKETS
    return to_list_array(
        HASHES_PER_WORD * np.fromiter(map(len, words), np.int64, len(words)),
        buckets.astype(np.int32).ravel(),
    )


@dataclass(frozen=True)
class TextCnn:
    """A trained network. ``vectors`` has one embedding per entry in the sorted ``buckets``; others map to zeros."""

    buckets: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps full texts to positive-class probabilities."""

        def embed_chunks(chunks: list[str]) -> pa.LargeListArray:
            hashes = word_hashes(chunks)
            rows = _lookup_embedding_rows(
                self.buckets, hashes.values.to_numpy()
            ).reshape(-1, HASHES_PER_WORD)
            word_counts = hashes.value_lengths().to_numpy() // HASHES_PER_WORD
            return to_list_array(
                EMBEDDING_DIM * word_counts, self.vectors[rows].sum(axis=1).ravel()
            )

        embed = ChunkedEncoder(embed_chunks)

        def score(texts: pa.Array) -> np.ndarray:
            embeddings = embed(texts)
            words = embeddings.values.to_numpy().reshape(-1, EMBEDDING_DIM)
            pooled = _k_max_pool(
                *_sliding_windows(
                    words, embeddings.value_lengths().to_numpy() // EMBEDDING_DIM
                ),
                self.filters
            )
            return _sigmoid(np.tensordot(pooled, self.output) + self.bias)

        return score


def train(texts: list[np.ndarray], is_positive: np.ndarray, seed: int = 0) -> TextCnn:
    """Train a network on texts encoded by :func:`word_hashes`, using mini-batches shuffled with ``seed``.

    If either class has no examples, training is skipped and the model always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM) < EMBEDDING_DIM * widths[:, None]
    )
    filters = np.abs(rng.normal(0, 0.2, filter_mask.shape)) * filter_mask
    output = np.full((POOL_TOP_K, len(widths)), 0.1)
    bias = np.log([(is_positive.sum() + 0.5) / ((~is_positive).sum() + 1)])
    if is_positive.all() or not is_positive.any():
        zero_embedding = np.zeros((1, EMBEDDING_DIM), dtype=np.float32)
        return TextCnn(
            np.array([NUM_BUCKETS]),
            zero_embedding,
            _quantize(filters),
            0 * output,
            float(bias[0]),
        )

    buckets = _select_frequent_buckets(texts)
    examples = [
        _lookup_embedding_rows(buckets, hashes).reshape(-1, HASHES_PER_WORD)
        for hashes in texts
    ]
    vectors = np.zeros((len(buckets), EMBEDDING_DIM), dtype=np.float32)
    adam_step = _make_adam_optimizer([filters, output, bias])
    adagrad_step = _make_adagrad_optimizer(vectors)

    epochs = max(EPOCHS, -(-MIN_STEPS * BATCH_SIZE // len(texts)))
    for batch in batched(
        np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)]), BATCH_SIZE
    ):
        rows = np.concatenate([examples[i] for i in batch])
        word_counts = np.array([len(examples[i]) for i in batch])
        labels = is_positive[list(batch)]
        words = sum(vectors.take(hash_rows, axis=0) for hash_rows in rows.T)
        word_grad, filter_grad, output_grad, bias_grad = compute_gradients(
            words, word_counts, labels, filters, output, bias[0]
        )
        adam_step(
            [
                filter_grad * filter_mask + WEIGHT_DECAY * filters,
                output_grad + WEIGHT_DECAY * output,
                bias_grad,
            ]
        )
        adagrad_step(rows, word_grad)
        vectors[-1] = 0
    return TextCnn(
        buckets,
        _quantize(vectors),
        _quantize(filters),
        _quantize(output).astype(np.float64),
        float(bias[0]),
    )


def compute_gradients(
    words: np.ndarray,
    word_counts: np.ndarray,
    labels: np.ndarray,
    filters: np.ndarray,
    output: np.ndarray,
    bias: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the gradients for the word vectors, filters, output weights and bias over a batch of concatenated texts.

    Word vectors get the softmax surrogate gradient. The rest are gradients of the mean log loss.
    """
    windows, starts, stops = _sliding_windows(words, word_counts)
    activations = filters.astype(words.dtype) @ np.ascontiguousarray(windows).T
    weights = output.sum(axis=0)
    saliences = weights.astype(words.dtype) @ activations
    top_indices = np.array(
        [
            _pop_top_k(activations[:, start:stop])[0]
            for start, stop in zip(starts, stops)
        ]
    )
    top_windows = windows[starts[:, None, None] + top_indices]
    pooled = (top_windows * filters).sum(axis=-1)
    errors = _sigmoid(np.tensordot(pooled, output) + bias) - labels

    word_grads = []
    for error, start, stop in zip(errors, starts, stops):
        attention = np.exp(saliences[start:stop] - saliences[start:stop].max())
        # L2-normalize the attention so that the gradient does not shrink when spread over a long text.
        window_grad = np.append(
            np.zeros(_MAX_FILTER_WIDTH - 1),
            error * attention / np.linalg.norm(attention),
        )
        word_grads.append(
            sliding_window_view(window_grad, _MAX_FILTER_WIDTH)[:-POOL_TOP_K, ::-1]
        )
    logit_grad = errors / len(errors)
    return (
        np.concatenate(word_grads)
        @ (weights @ filters).reshape(_MAX_FILTER_WIDTH, EMBEDDING_DIM),
        (np.multiply.outer(logit_grad, output)[..., None] * top_windows).sum(
            axis=(0, 1)
        ),
        np.tensordot(logit_grad, pooled, 1),
        logit_grad.sum(),
    )


def _select_frequent_buckets(texts: list[np.ndarray]) -> np.ndarray:
    """Return the sorted buckets that meet ``MIN_DOC_FREQUENCY``, followed by an out-of-vocabulary sentinel."""
    occurrences = np.concatenate([np.unique(hashes) for hashes in texts])
    occurrences.sort()
    shifted = occurrences[MIN_DOC_FREQUENCY - 1 :]
    return np.append(
        np.unique(shifted[shifted == occurrences[: len(shifted)]]),
        np.int32(NUM_BUCKETS),
    )


def _lookup_embedding_rows(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    rows = np.searchsorted(buckets, hashes)
    return np.where(buckets[rows] == hashes, rows, len(buckets) - 1).astype(np.int32)


def _sliding_windows(
    words: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding-window view of the concatenated word vectors, plus each text's start and stop window offsets.

    Each text is zero-padded so that its last windows are all zeros. Pooling therefore also acts as a ReLU, and works
    for texts with no words.
    """
    ends = np.cumsum(word_counts)
    padding = POOL_TOP_K + _MAX_FILTER_WIDTH - 1
    padded = np.insert(
        words.ravel(), np.repeat(EMBEDDING_DIM * ends, padding * EMBEDDING_DIM), 0
    )
    starts = ends - word_counts + padding * np.arange(len(word_counts))
    return (
        sliding_window_view(padded, _MAX_FILTER_WIDTH * EMBEDDING_DIM)[::EMBEDDING_DIM],
        starts,
        starts + word_counts + POOL_TOP_K,
    )


def _k_max_pool(
    windows: np.ndarray, starts: np.ndarray, stops: np.ndarray, filters: np.ndarray
) -> np.ndarray:
    """Return each filter's ``POOL_TOP_K`` largest activations per text. Long texts are processed in batches."""
    pooled = np.zeros((len(starts), POOL_TOP_K, len(filters)), dtype=np.float32)
    for running_top_k, start, stop in zip(pooled, starts.tolist(), stops.tolist()):
        for batch_start in range(start, stop, _WINDOW_BATCH_SIZE):
            window_batch = np.ascontiguousarray(
                windows[batch_start : min(stop, batch_start + _WINDOW_BATCH_SIZE)]
            )
            running_top_k[:] = _pop_top_k(
                np.hstack([running_top_k.T, filters @ window_batch.T])
            )[1]
    return pooled


def _pop_top_k(activations: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the indices and values of each row's ``POOL_TOP_K`` largest entries, setting them to -inf in place."""
    rows = np.arange(len(activations))
    indices = []
    values = []
    for _ in range(POOL_TOP_K):
        indices.append(activations.argmax(axis=1))
        values.append(activations[rows, indices[-1]])
        activations[rows, indices[-1]] = -np.inf
    return indices, values


def _make_adam_optimizer(
    parameters: list[np.ndarray],
) -> Callable[[list[np.ndarray]], None]:
    """Return a function that applies an in-place Adam update, given one gradient per parameter."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    step_count = 0

    def step(gradients: list[np.ndarray]) -> None:
        nonlocal step_count
        step_count += 1
        for parameter, learning_rate, gradient, m, v in zip(
            parameters, LEARNING_RATES, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= (
                learning_rate
                * m
                / (1 - 0.9**step_count)
                / (np.sqrt(v / (1 - 0.999**step_count)) + 1e-8)
            )

    return step


def _make_adagrad_optimizer(
    vectors: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], None]:
    """Return a function that applies an in-place Adagrad update, given each word's embedding rows and gradient."""
    squared_grad_sums = np.full(len(vectors), EMBEDDING_FLOOR)

    def step(rows: np.ndarray, word_grad: np.ndarray) -> None:
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse.ravel(), np.repeat(dim_grad, HASHES_PER_WORD))
                for dim_grad in word_grad.T
            ]
        )
        squared_grad_sums[unique_rows] += np.mean(gradient**2, axis=1)
        vectors[unique_rows] -= (
            EMBEDDING_LEARNING_RATE
            * gradient
            / np.sqrt(squared_grad_sums[unique_rows, None])
        )

    return step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _quantize(values: np.ndarray) -> np.ndarray:
    return (np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
        np.float32
    )
