"""Helpers for comparing a DataFrame with DuckDB results from the same Parquet files."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.plans.catalog import load_sql_statement

# Expected columns and unique key of each query, defined independently of its code and its SQL.
EXPECTED_SCHEMAS = json.loads(
    Path(__file__).with_name("result_layouts.json").read_text()
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's SQL file with the given name and return the result."""
    return run_sql(load_sql_statement(name), data_dir)


def run_named_sql_as_dict(name: str, data_dir: str) -> dict:
    """Run a two-column query and return a dict mapping the first column to the second."""
    return dict(zip(*run_named_sql(name, data_dir).to_pydict().values()))


def assert_expected_schema(name: str, result: pa.Table) -> None:
    if name in EXPECTED_SCHEMAS:
        fields = from_arrow_schema(result.schema)
        columns = [f"{field.name} {field.dataType.simpleString()}" for field in fields]
        assert ", ".join(columns) == EXPECTED_SCHEMAS[name]["columns"]
        distinct_keys = result.group_by(
            EXPECTED_SCHEMAS[name]["key"].split(", ")
        ).aggregate([])
        assert distinct_keys.num_rows == result.num_rows


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by exact columns first, so that floating-point error cannot reorder rows."""
    is_computed = {
        column.name: pa.types.is_floating(column.type)
        and not column.name.endswith("_coordinate")
        for column in table.schema
    }
    return table.sort_by(
        [(name, "ascending") for name in sorted(is_computed, key=is_computed.get)]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Null and NaN are distinct. Doubles are compared with a tolerance of 1e-9.
    """
    actual, expected = (
        _sort_rows(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), err_msg=name
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
