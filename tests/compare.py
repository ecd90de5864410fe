"""Compare Spark results with DuckDB's."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pinwatch.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return pa.table(conn.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    fields = sorted(left.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for field in fields:
        actual_col = left[field.name]
        expected_col = right[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name
