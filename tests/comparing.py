"""Helpers for comparing query results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from planlabel.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts of native Python values."""
    return df.toArrow().to_pylist()


def _flatten(value: object, key_parts: list, floats: list) -> None:
    if isinstance(value, float):
        key_parts.append("number")
        floats.append(value)
    elif isinstance(value, dict):
        _flatten(list(value.items()), key_parts, floats)
    elif isinstance(value, list | tuple):
        key_parts.append(f"[{len(value)}]")
        for element in value:
            _flatten(element, key_parts, floats)
    else:
        key_parts.append(repr(value))


def _normalize_rows(rows: Iterable | DataFrame) -> list[tuple[str, list]]:
    flattened = []
    for row in collect_rows(rows) if isinstance(rows, DataFrame) else rows:
        key_parts, floats = [], []
        _flatten(row, key_parts, floats)
        flattened.append((" ".join(key_parts), floats))
    return sorted(flattened)


def assert_same_rows(
    actual: Iterable | DataFrame, expected: Iterable | DataFrame
) -> None:
    """Assert that both inputs have the same rows, duplicate counts and column order, ignoring row order."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for (actual_key, actual_floats), (expected_key, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert actual_key == expected_key, f"{actual_key} instead of {expected_key}"
        for actual_value, expected_value in zip(
            actual_floats, expected_floats, strict=True
        ):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), f"{actual_value} != {expected_value} in {actual_key}"
