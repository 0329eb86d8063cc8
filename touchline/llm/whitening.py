"""Whiten embeddings using shifted CholeskyQR (Fukaya et al. 2020).

Eigendecomposition of the covariance matrix loses half the significant digits, so the centred matrix A is QR-factorized
instead. Each pass solves all rows against the triangular factors computed so far and aggregates their Gram matrix
across the cluster. Its Cholesky decomposition gives the next factor. The product of the factors is R, whose SVD gives
the components. Q is never materialized, and only d x d matrices leave the executors, where d is the vector dimension.
"""

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named
from touchline.scaling.groups import matrix_to_lists
from touchline.scaling.sums import sum_over_batches

# Limits each collected or broadcast matrix to 128 MB.
MAX_DIMENSIONS = 4_096
# Two passes suffice for typical data; this many cover any condition number within double precision.
MAX_PASSES = 4
# A component whose standard deviation is below this fraction of the vectors' magnitude is rounding noise.
NOISE_TOLERANCE = 1e-13
MAX_BLOCK_VALUES = 2**20


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to ``count`` vectors. The rows of ``components`` are unit vectors, by descending ``variances``."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The matrix that maps centred vectors to whitened coordinates."""
        return self.components.T / np.sqrt(self.variances)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    # array_contains returns null if there is no match and the array has a null element, so those vectors fail too.
    non_finite_checks = [
        F.array_contains(vector.cast("array<double>"), float(name))
        for name in ("nan", "inf", "-inf")
    ]
    return reduce(operator.or_, non_finite_checks).eqNullSafe(False)


def fit_whitening(
    rows: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``components`` (default all) to the valid vectors in ``column``, scanning ``rows`` once per pass.

    Uses population variance, and duplicate rows count each time. Vectors are zero-padded to the longest length.
    Zero-variance directions can't be whitened and are dropped, so empty input or a single vector yields no components.
    Each component's largest-magnitude entry is positive. The basis is arbitrary among components with equal variance.
    """
    vectors = _select_vectors(rows, column)
    count, width = (
        vectors.filter(is_valid_vector(F.col("vector")))
        .select(F.count("*"), F.max(F.size("vector")))
        .first()
    )
    if not width:
        return WhiteningModel(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {width} entries, more than the {MAX_DIMENSIONS} that can be whitened"
        )
    mean = (
        _sum_over_blocks(
            vectors, width, lambda block: np.asfortranarray(block).sum(axis=0), width
        )
        / count
    )
    _, singular_values, directions = np.linalg.svd(_compute_r_factor(vectors, mean))
    variances = singular_values**2 / count
    indices = np.flatnonzero(
        variances > NOISE_TOLERANCE**2 * (variances.sum() + mean @ mean)
    )[:components]
    signs = np.sign(directions[indices, np.abs(directions[indices]).argmax(axis=1)])
    return WhiteningModel(
        count,
        mean,
        signs[:, None] * directions[indices],
        variances[indices],
        float(variances.sum()),
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with the centred vector's projection onto each component, in standard deviations.

    Invalid vectors produce null. Vectors are zero-padded or truncated to the fitted dimension.
    An existing ``whitened`` column is replaced, and all other columns are preserved.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        (model.mean, model.projection)
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_model.value
        blocks = [
            ((block - mean) @ projection, is_valid)
            for block, is_valid in _iter_blocks(vectors, len(mean))
        ]
        whitened, is_valid = map(np.concatenate, zip(*blocks))
        return matrix_to_lists(whitened).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return rows.withColumn("whitened", project(named(column).cast("array<double>")))


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance matrix and the identity.

    The result is 0 if there are no components or no valid vectors.
    """
    if not (width := len(model.variances)):
        return 0.0
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        (model.mean, model.projection)
    )

    def compute_block_moments(block: np.ndarray) -> np.ndarray:
        mean, projection = broadcast_model.value
        # Append a column of ones so the Gram matrix also contains the column sums and the row count.
        augmented = np.column_stack([(block - mean) @ projection, np.ones(len(block))])
        return augmented.T @ augmented

    moments = _sum_over_blocks(
        _select_vectors(rows, column),
        len(model.mean),
        compute_block_moments,
        (width + 1) ** 2,
    ).reshape(width + 1, -1)
    broadcast_model.destroy()
    if not (count := moments[-1, -1]):
        return 0.0
    # The rows are already centred on the fitted mean, so this is only the offset of their own mean from it.
    residual_mean = moments[-1, :-1] / count
    return float(
        np.abs(
            moments[:-1, :-1] / count
            - np.outer(residual_mean, residual_mean)
            - np.eye(width)
        ).max()
    )


def _select_vectors(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(named(column).cast("array<double>").alias("vector"))


def _compute_r_factor(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Compute R for the centred vectors, shifting the first Gram matrix and any later one that is nearly singular."""
    identity, factors = np.eye(len(mean)), []
    for _ in range(MAX_PASSES):
        gram = _gram(vectors, mean, factors)
        if not gram.any():
            return gram
        shift = 11 * len(mean) * np.finfo(float).eps * gram.trace()
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        needs_shift = not factors or min_eigval < shift
        factors.append(
            np.linalg.cholesky(
                gram + needs_shift * (shift - min(min_eigval, 0)) * identity, upper=True
            )
        )
        # Converged: with columns this close to orthonormal, the latest factor achieves full precision.
        if not needs_shift and max_eigval < 2 * min_eigval:
            break
    return reduce(np.matmul, reversed(factors))


def _gram(
    vectors: DataFrame, mean: np.ndarray, factors: list[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred vectors after a triangular solve with each of ``factors`` in order."""
    broadcast_factors = vectors.sparkSession.sparkContext.broadcast(factors)

    def compute_block_gram(block: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray((block - mean).T)
        for factor in broadcast_factors.value:
            _solve_triangular(columns, factor)
        return columns @ columns.T

    gram = _sum_over_blocks(
        vectors, len(mean), compute_block_gram, len(mean) ** 2
    ).reshape(len(mean), -1)
    broadcast_factors.destroy()
    return gram


def _solve_triangular(columns: np.ndarray, upper: np.ndarray) -> None:
    """Solve ``X @ upper == columns.T`` by recursive forward substitution, overwriting ``columns`` with ``X.T``."""
    if len(upper) == 1:
        columns /= upper
        return
    half = len(upper) // 2
    _solve_triangular(columns[:half], upper[:half, :half])
    columns[half:] -= upper[:half, half:].T @ columns[:half]
    _solve_triangular(columns[half:], upper[half:, half:])


def _sum_over_blocks(
    vectors: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``term(block)``, which has ``size`` elements, over blocks that cover each valid vector exactly once."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            term(block).ravel() for block, _ in _iter_blocks(batch["vector"], width)
        )

    return sum_over_batches(vectors, sum_batch, size)


def _iter_blocks(
    vectors: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each size-limited chunk's valid vectors, truncated or zero-padded to ``width``, and its validity mask."""
    chunk_size = MAX_BLOCK_VALUES // max(width, 1)
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors.slice(start, chunk_size)
        lengths = pc.list_value_length(chunk).fill_null(0).to_numpy()
        entries = pc.list_flatten(chunk).to_numpy(zero_copy_only=False)
        is_valid = np.array(chunk.is_valid())
        is_finite = np.isfinite(entries)
        if is_valid.all() and is_finite.all() and (lengths == width).all():
            yield entries.reshape(len(chunk), width), is_valid
            continue
        row_indices = np.repeat(np.arange(len(chunk)), lengths)
        is_valid[row_indices[~is_finite]] = False
        col_indices = (
            np.arange(len(entries)) - (np.cumsum(lengths) - lengths)[row_indices]
        )
        block = np.zeros((len(chunk), width))
        block[np.arange(width) < lengths[:, None]] = entries[col_indices < width]
        yield block[is_valid], is_valid
