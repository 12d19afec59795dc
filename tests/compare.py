"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_nulls_first_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows. Doubles are compared with a small tolerance."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    if not ordered:
        sort_columns = [
            name for name in actual_table.column_names if name not in float_columns
        ] + float_columns
        sort_keys = [(name, "ascending") for name in sort_columns]
        actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
            sort_keys
        )
    for name in actual_table.column_names:
        if actual_table[name].equals(expected[name]):
            continue
        pairs = zip(
            actual_table[name].to_pylist(), expected[name].to_pylist(), strict=True
        )
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(
                actual_value, expected_value
            ), f"{name} is {actual_value!r}, not {expected_value!r}, in {actual_table.slice(index, 1).to_pylist()}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
