"""Compare the schema and rows of Spark results against DuckDB."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


@contextmanager
def duckdb_over(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb_over(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sort_rows(_to_tuples(df.toArrow()))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(tuples: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(tuples, key=sort_key)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-300)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(_to_tuples(actual)), _sort_rows(_to_tuples(expected))
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
