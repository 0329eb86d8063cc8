"""Helpers for comparing Spark results with reference rows from DuckDB or plain Python."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "match_id") -> dict:
    return {row[key]: row for row in collect_rows(df)}


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows in any order. Duplicates count, and floats must be within ``tolerance``."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_exact_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def _exact_sort_key(value) -> str:
    if isinstance(value, dict):
        return _exact_sort_key([value[name] for name in sorted(value)])
    if isinstance(value, list):
        return ",".join(map(_exact_sort_key, value))
    return "" if isinstance(value, float) else repr(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name], tolerance) for name in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def average_ranks(values) -> np.ndarray:
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return (np.cumsum(counts) - (counts - 1) / 2)[inverse_indices]


def roc_auc(scores, is_positive) -> float:
    is_positive = np.array(is_positive)
    num_positives = is_positive.sum()
    u_statistic = (
        average_ranks(scores)[is_positive].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(is_positive) - num_positives))


def spearman_correlation(x, y) -> float:
    return np.corrcoef(average_ranks(x), average_ranks(y))[0, 1]
