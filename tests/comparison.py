"""Helpers to run DuckDB SQL on a data directory and compare results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOLERANCE = {pa.float64(): 1e-9, pa.float32(): 1e-6}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Floats are compared within ``TOLERANCE``."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} != {expected.type}"
    if actual.type in TOLERANCE:
        tolerance = TOLERANCE[actual.type]
        equal = np.isclose(
            actual, expected, rtol=tolerance, atol=tolerance, equal_nan=True
        )
    else:
        equal = np.asarray(pc.equal(actual, expected).fill_null(True))
    mismatches = np.flatnonzero(
        ~equal | np.not_equal(actual.is_null(), expected.is_null())
    )
    assert not mismatches.size, (
        f"{name}: {mismatches.size} values differ, first at {mismatches[0]}: "
        f"{actual[mismatches[0]]} != {expected[mismatches[0]]}"
    )
