"""Helpers for inspecting results and query plans, and for comparing results against DuckDB."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from showshelf.schemas import INPUT_SCHEMAS


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after ``df.collect()``, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS _task").toArrow()[
        "_task"
    ]
    return max(Counter(partition_ids.to_pylist()).values())


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding differences do not affect the order."""
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(column.type) for column in table.columns]

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value, is_float in zip(row, float_mask) if not is_float]
        floats = [
            (value is None, value or 0)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return repr(non_floats), floats

    return sorted(zip(*columns), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-11)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def size_estimate_bit_length(df: DataFrame) -> int:
    """Return the bit length of the optimized plan's ``sizeInBytes`` estimate."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)).bit_length()
