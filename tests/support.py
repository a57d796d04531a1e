"""Helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.crosscheck import build_duckdb_sql
from loanlens.datasets import TABLE_SCHEMAS
from loanlens.operators.frames import create_local_df

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def create_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_table(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to the named table in a snapshot directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the named table's schema using ``create_arrow_table``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str
) -> list:
    """Evaluate an expression on a column named ``value`` and return the results in input order."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, null_mask, rounded_floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_rounding_ties(connection: duckdb.DuckDBPyConnection) -> dict[str, str]:
    """Map rounded-up to rounded-down strings for mart averages that could round either way.

    These averages are within floating-point summation error of a half-cent boundary.
    """
    means = connection.sql(
        f"""SELECT avg(loan_amount), avg(loan_return) FROM ({build_duckdb_sql("loan_fact_table")})
        GROUP BY home_ownership, verification_status, ROLLUP (employment_length)"""
    )
    formatted_bounds = {
        f"{prefix}{mean * (1 + 1e-14):,.2f}": f"{prefix}{mean * (1 - 1e-14):,.2f}"
        for row in means.fetchall()
        for prefix, mean in zip(("$", ""), row)
        if mean is not None
    }
    return {upper: lower for upper, lower in formatted_bounds.items() if upper != lower}


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query result."""
    expected = connection.sql(sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    expected_rows, usd_columns = expected.fetchall(), [
        name for name in df.columns if name.endswith("_usd")
    ]
    if usd_columns and (ties := _get_rounding_ties(connection)):
        df = df.replace(ties, subset=usd_columns)
        expected_rows = [
            [ties.get(value, value) for value in row] for row in expected_rows
        ]
    assert_rows_equal(df, expected_rows)
