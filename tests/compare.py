"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import csv
import importlib.util
import json
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from loanrisk.operators.small_tables import create_local_df
from loanrisk.plans.shared_sql import WITH
from loanrisk.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect(input_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in the input directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query(input_dir: Path, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the ``shared_sql`` CTEs in scope and return its rows."""
    with connect(input_dir) as connection:
        return connection.sql(f"{WITH} {statement}").fetchall()


def evaluate(
    spark: SparkSession, expression: Column, dtype: str, values: Iterable
) -> list:
    """Evaluate the expression on each value, supplied in a column named ``value``."""
    df = create_local_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def get_reference_sql(plan: Callable) -> str | None:
    """Return the reference SQL for a job or report, or None if it has none."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: Path) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    with connect(input_dir) as connection:
        expected = connection.sql(sql)
        types = [_DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} is not {expected_row}"


def read_single_csv(directory: Path) -> list[dict[str, str]]:
    """Read the rows from a directory that must contain exactly one CSV file."""
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def read_single_json(directory: Path) -> dict:
    """Read the object from a directory whose part files must contain exactly one JSON line."""
    (line,) = [
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    return json.loads(line)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def _close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]
