"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.sources.schemas import SCHEMAS


def connect_duckdb(root: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each consolidated table under ``root``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(root) / f"{name}.parquet"
        if table_path.exists():
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted so the order is independent of partitioning."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def list_files_with_mtime(root: Path) -> set[tuple[Path, int]]:
    """Return the relative path and modification time of every file under ``root``."""
    return {
        (path.relative_to(root), path.stat().st_mtime_ns)
        for path in root.rglob("*")
        if path.is_file()
    }


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, root: Path | str) -> None:
    """Assert that the DataFrame has the same schema (column names, order and types) and rows as the SQL result."""
    expected = connect_duckdb(root).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def _flatten_values(value) -> list:
    if isinstance(value, dict):
        return _flatten_values(list(value.values()))
    if isinstance(value, list | tuple):
        return ["[", *(leaf for item in value for leaf in _flatten_values(item)), "]"]
    return [value]


def _sort_key(row) -> tuple[str, str]:
    """Build a sort key that compares non-float values first, so rounding errors rarely affect the order."""
    leaves = _flatten_values(row)
    exact = ["number" if isinstance(leaf, float) else leaf for leaf in leaves]
    rounded = [
        f"{leaf * math.pi + 0.0:.6g}" for leaf in leaves if isinstance(leaf, float)
    ]
    return repr(exact), repr(rounded)


def _is_close(actual, expected) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
                or math.isnan(a)
                and math.isnan(b)
            )
        return a == b

    actual = _flatten_values(actual)
    expected = _flatten_values(expected)
    return len(actual) == len(expected) and all(map(values_match, actual, expected))
