"""Compare Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vintagelake.queries.statements import statement
from vintagelake.sources.tables import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def run_reference_sql(query_name: str, data_dir: Path) -> duckdb.DuckDBPyRelation:
    """Run a query's reference SQL in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(statement(query_name))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, converting timestamps to timezone-naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in df.toArrow().columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by all columns in order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, data_dir: Path
) -> None:
    """Assert that columns, types and rows match the reference SQL result, within floating-point tolerance."""
    expected = run_reference_sql(query_name, data_dir)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} != {expected.columns}, {expected_types}"
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
