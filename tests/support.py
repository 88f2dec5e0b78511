"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballotlink.layouts import TABLE_SCHEMAS
from ballotlink.operators.columns import create_literal_df
from ballotlink.statements import SqlStatements

STATEMENTS = SqlStatements()

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def make_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalar values for a single-column schema."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_literal_df(spark, tuples, StructType.fromDDL(schema))


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows; the first column defaults to the 1-based row number."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    values = [tuple(row.values()) for row in make_arrow_table(name, rows).to_pylist()]
    return create_literal_df(spark, values, TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each input table as two Parquet files and return the directory; omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        rows = make_arrow_table(name, tables.get(name, []))
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(rows[: len(rows) // 2], table_dir / "a.parquet")
        pq.write_table(rows[len(rows) // 2 :], table_dir / "b.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as rows that :func:`write_tables` accepts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return connect_duckdb(data_dir).execute(STATEMENTS.render(name)).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, reporting a few differences on failure."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_rows_equal(actual, expected.fetchall())
