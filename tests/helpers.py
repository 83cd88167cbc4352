"""Helpers for comparing results to expected rows or reference SQL, and for writing test tables."""

from __future__ import annotations

import math
import os
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidetable.sources.catalog import SCHEMAS, table_path
from tidetable.sources.saved import SavedTable

# Disable auto-broadcast joins and partition coalescing so small inputs run like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _sort_key(row: tuple, float_indices: set[int]) -> tuple:
    """Build a sort key that tolerates rounding error by comparing full-precision floats last."""
    exact_keys = [
        (value is None, str(value))
        for i, value in enumerate(row)
        if i not in float_indices
    ]
    float_keys = [(row[i] is None, row[i] or 0.0) for i in sorted(float_indices)]
    return exact_keys, *[
        [f"{is_null}{x:.{digits}e}" for is_null, x in float_keys] for digits in (6, 16)
    ]


def _values_match(actual, expected, rel: float, margin: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=margin)
    return actual == expected


def assert_rows_equal(
    actual, expected, rel: float = 1e-9, margin: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = actual if isinstance(actual, list) else collect_tuples(actual)
    expected = [tuple(row) for row in expected]
    assert len(actual) == len(expected), (actual[:10], expected[:10])
    float_indices = {
        i for row in actual for i, v in enumerate(row) if isinstance(v, float)
    }
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key(row, float_indices))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(_values_match(a, b, rel, margin) for a, b in value_pairs), (
            actual_row,
            expected_row,
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (f.name, str(f.type).split("[")[0].replace("large_", ""))
            for f in table.schema
        ]

    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert normalize_schema(actual) == normalize_schema(expected)
    assert_rows_equal(actual, collect_tuples(expected))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_rows(path, table_name: str, rows) -> None:
    """Write dicts, or tuples in column order, to one Parquet file using the table's schema."""
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder, **tables) -> str:
    for table_name, rows in tables.items():
        write_rows(table_path(folder, table_name), table_name, rows)
    return str(folder)


def saved(spark, output_dir, table_name: str) -> DataFrame:
    return SavedTable(spark, os.path.join(output_dir, table_name)).read()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)
