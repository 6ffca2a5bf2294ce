"""Helpers to run DuckDB SQL on a data directory and compare tables, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from boxtally.schemas import TABLE_SCHEMAS
from boxtally.sources.tables import table_path


def connect(data_dir: str):
    """Return an in-memory DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/**/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query against the tables in ``data_dir`` and return an Arrow table."""
    return pa.table(connect(data_dir).sql(sql))


def table_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def same_value(actual, expected) -> bool:
    """Compare two values, using a relative tolerance for floats. Zero must match exactly."""
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        table_to_rows(actual.sort_by(sort_keys)),
        table_to_rows(expected.sort_by(sort_keys)),
    ):
        assert actual_row == expected_row or all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_result(df, expected: list[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = df.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    rows = [dict(zip(schema.names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(rows, schema))
