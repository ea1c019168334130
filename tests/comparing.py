"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_query(folder, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(folder, query: str) -> list[tuple]:
    return _to_tuples(run_duckdb_query(folder, query))


def assert_matches_sql(df, folder, query: str) -> int:
    """Assert that columns and rows match DuckDB's, including duplicates. Return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_query(folder, query)
    assert actual.column_names == expected.column_names
    actual_counts = Counter(_to_tuples(actual))
    expected_counts = Counter(_to_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"
    return actual.num_rows


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
