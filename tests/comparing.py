"""Compare Spark results with DuckDB or with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from parcelscope.sources.schemas import ALL_TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in ALL_TABLES.values():
        path = Path(data_dir, f"{spec.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(spec.name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, comparing doubles within a relative or absolute tolerance."""
    actual = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, (float, int)):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(data_type).lower(), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result.dtypes} instead of {expected_types}"
        assert_rows(result, expected.fetchall(), ordered)
