"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by exact columns first, then by rounded doubles and lists, so rounding errors don't affect row order."""
    exact_keys, approx_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            approx_keys[name] = pc.cast(column, pa.float32(), safe=False)
        elif pa.types.is_list(column.type):
            approx_keys[name] = pa.array(
                [str(values) for values in column.to_pylist()], pa.string()
            )
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | approx_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    same_nulls = pc.equal(actual.is_null(), expected.is_null())
    assert pc.all(
        same_nulls, min_count=0
    ).as_py(), f"{name} differs in nulls at row {pc.index(same_nulls, False)}"
    if pa.types.is_list(expected.type):
        assert (
            actual.value_lengths() == expected.value_lengths()
        ), f"{name} differs in length"
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type}, expected {expected.type}"
    if pa.types.is_floating(expected.type):
        actual_values = actual.drop_null().to_numpy()
        expected_values = expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-11, err_msg=name
        )
    else:
        row = pc.index(pc.equal(actual, expected), False).as_py()
        assert (
            row < 0
        ), f"{name} is {actual[row]} at row {row}, expected {expected[row]}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_for_comparison(actual).columns,
        _sort_for_comparison(expected).columns,
    ):
        _assert_same_column(
            name, actual_col.combine_chunks(), expected_col.combine_chunks()
        )
