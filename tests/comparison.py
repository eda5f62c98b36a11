"""Helpers for comparing query results with DuckDB reference results on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from brickyield.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows in any order, tolerating float error from summation order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        np.testing.assert_array_equal(
            _to_object_array(actual[name]), _to_object_array(expected[name]), name
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name],
            expected[name],
            rtol=tolerance,
            atol=1000 * tolerance,
            err_msg=name,
        )


def _to_object_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=object)
