"""Helpers for comparing query results with DuckDB, ignoring row order and allowing for floating-point error."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.schemas import INPUT_SCHEMAS
from wakeline.statements import prepend_definitions


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement that may reference the shared definitions and return a pandas DataFrame."""
    return run_sql(data_dir, prepend_definitions(statement)).to_pandas()


def to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, types, strict=True))))


def to_normalized_pandas(df: DataFrame) -> pd.DataFrame:
    return to_normalized_arrow(df).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a tolerance of 1e-9."""
    actual, expected = to_normalized_arrow(actual), to_normalized_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in double_columns:
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            row = next(row for row in range(len(left)) if left[row] != right[row])
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a shuffle-free query and return a scan metric: `numFiles`, or `numOutputRows` after Parquet data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )
