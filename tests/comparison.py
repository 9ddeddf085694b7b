"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by 1e-9."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in non_float_columns:
            is_equal = actual[name].equals(expected[name])
            assert (
                is_equal or actual[name].to_pylist() == expected[name].to_pylist()
            ), name
        else:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-12, 1e-9, err_msg=name
            )
