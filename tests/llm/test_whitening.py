"""Tests for embedding whitening against in-memory eigendecomposition and SVD references."""

import pickle
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import write_tables, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
    read_stored_rows,
)
from touchline.llm import queries, queries_sql, whitening

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [float("nan"), 0.0, 0.0],
    [0.0, 0.0, -float("inf")],
]


def embedding_table(vectors, element_type=pa.float64()) -> pa.Table:
    vectors = pa.array(list(vectors), pa.list_(element_type))
    return pa.table(
        {"vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": vectors}
    )


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(embedding_table(vectors)).repartition(3)


def matrix_with_singular_values(singular_values, n_rows=400) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n_rows, len(singular_values)))
    left = np.linalg.qr(noise - noise.mean(axis=0))[0]
    right = np.linalg.qr(rng.normal(size=(len(singular_values),) * 2))[0]
    return left * singular_values @ right


@pytest.mark.parametrize("table", ["given", "odd"])
def test_query_matches_covariance_eigendecomposition(
    spark, medium_dir, tmp_path, table
):
    offset_vectors = (
        np.random.default_rng(1).normal(size=(60, 6)) * [9, 5, 3, 2, 1, 0] + 4_000
    ).tolist()
    edge_case_table = embedding_table(
        [*offset_vectors, *offset_vectors[:1] * 40, *INVALID_VECTORS], pa.float32()
    )
    data_dir = (
        medium_dir
        if table == "given"
        else write_tables(tmp_path, embeddings=edge_case_table)
    )
    stored_vectors = {
        row["vec_id"]: np.array(row["embedding"], dtype=float)
        for row in read_stored_rows(data_dir, "embeddings")
    }
    quantized = {
        vec_id: np.floor(256 * vector)
        for vec_id, vector in stored_vectors.items()
        if np.isfinite(vector).all()
    }
    distinct_vectors = np.unique(list(quantized.values()), axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))

    result_df = queries.whitened_embeddings(spark, data_dir)
    assert_same_rows(
        result_df.select("vec_id", "n", "deviation").distinct(),
        run_duckdb_query(data_dir, queries_sql.GRID_DEVIATIONS_SQL),
    )
    rows = collect_rows(result_df)
    assert sorted((row["vec_id"], row["component"]) for row in rows) == sorted(
        product(quantized, (1, 2, 3, 4))
    )
    for row in rows:
        variance = variances[-row["component"]]
        eigenvector = eigenvectors[:, -row["component"]]
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        expected = (
            (quantized[row["vec_id"]] - distinct_vectors.mean(axis=0))
            @ eigenvector
            / np.sqrt(variance)
        )
        assert row["whitened"] == pytest.approx(expected, abs=1e-10)
        assert row["explained"] == pytest.approx(variance / variances.sum(), rel=1e-12)
        assert row["identity_error"] == rows[0]["identity_error"] < 1e-12


@pytest.mark.parametrize(("condition", "passes"), [(10, 2), (1e10, 3)])
def test_small_variances_stay_accurate_when_covariance_is_ill_conditioned(
    spark, monkeypatch, condition, passes
):
    gram_calls, original_gram = [], whitening._gram
    monkeypatch.setattr(
        whitening, "_gram", lambda *args: gram_calls.append(1) or original_gram(*args)
    )
    singular_values = np.geomspace(1, 1 / condition, 12)
    embeddings_df = create_embeddings_df(
        spark, matrix_with_singular_values(singular_values)
    )
    model = whitening.fit_whitening(embeddings_df)
    assert len(gram_calls) == passes
    assert np.sqrt(model.variances * model.count) == pytest.approx(
        singular_values, rel=1e-15 * condition, abs=0
    )
    assert model.components @ model.components.T == pytest.approx(np.eye(12), abs=1e-12)
    assert whitening.identity_error(embeddings_df, model) < 1e-14 * condition


def test_drops_zero_variance_components(spark):
    embeddings_df = create_embeddings_df(
        spark, np.random.default_rng(2).normal(size=(4, 10)) + 50
    )
    model = whitening.fit_whitening(embeddings_df)
    assert len(model.components) == 3 and model.explained.sum() == pytest.approx(1)
    assert whitening.identity_error(embeddings_df, model) < 1e-9
    assert whitening.identity_error(embeddings_df.filter("vec_id < 2"), model) > 0.1


def test_broadcasts_do_not_require_package_on_executors(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    embeddings_df = create_embeddings_df(spark, matrix_with_singular_values([3, 2, 1]))
    model = whitening.fit_whitening(embeddings_df)
    whitening.whiten(embeddings_df, model)
    whitening.identity_error(embeddings_df, model)
    assert broadcast_values and b"touchline" not in pickle.dumps(broadcast_values)


def test_identity_error_centers_new_data_on_its_own_mean(spark):
    vectors = matrix_with_singular_values([3, 2, 1])
    model = whitening.fit_whitening(create_embeddings_df(spark, vectors))
    shifted_vectors = 2 * vectors[:100] + 5
    expected = np.abs(
        np.cov((shifted_vectors @ model.projection).T, bias=True) - np.eye(3)
    ).max()
    assert whitening.identity_error(
        create_embeddings_df(spark, [*shifted_vectors, *INVALID_VECTORS]), model
    ) == pytest.approx(expected)


def test_handles_ragged_or_invalid_vectors_and_conflicting_columns(spark):
    vectors = [
        [3.0, 0.0, 1.0],
        [-3.0, 0.0, 1.0],
        [0.0, 2.0],
        [0.0, 2.0, 0.0],
        [],
        *INVALID_VECTORS,
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, vectors), "whitened", "vector", "place", "value"
    )
    model = whitening.fit_whitening(embeddings_df, components=2)
    assert (model.count, model.mean.tolist()) == (5, [0, 0.8, 0.4])
    rows_by_id = collect_by_key(whitening.whiten(embeddings_df, model), "vec_id")
    assert [rows_by_id[n]["whitened"][0] for n in range(5)] == pytest.approx(
        np.array([3, -3, 0, 0, 0]) / np.sqrt(3.6)
    )
    assert (
        rows_by_id[2]["whitened"] == pytest.approx(rows_by_id[3]["whitened"])
        and rows_by_id[0]["vector"] == "mine"
    )
    assert [rows_by_id[n]["whitened"] for n in range(5, 9)] == [None] * 4
    extra_dimension_df = whitening.whiten(
        create_embeddings_df(spark, [[3.0, 0.0, 1.0, 99.0]]), model
    )
    assert extra_dimension_df.first().whitened == pytest.approx(
        rows_by_id[0]["whitened"]
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    assert (
        len(whitening.fit_whitening(create_embeddings_df(spark, vectors)).components)
        == 0
    )
    data_dir = write_tables(tmp_path, embeddings=embedding_table(vectors, pa.float32()))
    assert queries.whitened_embeddings(spark, data_dir).collect() == []


def test_handles_large_values_and_rejects_too_many_dimensions(spark, tmp_path):
    result_df = queries.whitened_embeddings(
        spark, write_tables(tmp_path, embeddings=embedding_table([[1e9], [-1e9]]))
    )
    assert sorted(result_df.select("whitened", "deviation").collect()) == [
        (pytest.approx(x), None) for x in (-1, 1)
    ]
    with pytest.raises(ValueError, match="5000 entries"):
        whitening.fit_whitening(create_embeddings_df(spark, [[0.0] * 5_000]))
