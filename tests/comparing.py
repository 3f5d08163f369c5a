"""Compare DataFrames with expected rows and with DuckDB results, regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from lapsewise.session import create_small_dataframe

_DUCKDB_TYPES = {
    "string": "varchar",
    "timestamp": "timestamp with time zone",
    "array<bigint>": "bigint[]",
}


def _to_hashable_rows(table):
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    ]


def collect_row_counts(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples, with timestamps in UTC."""
    return Counter(
        _to_hashable_rows((df.select(*columns) if columns else df).toArrow())
    )


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates."""
    assert collect_row_counts(df) == Counter(expected)


def evaluate(spark, expression, sql_type, inputs):
    """Evaluate a column expression on each input and return a dict of input to result."""
    df = create_small_dataframe(spark, [(value,) for value in inputs], f"x {sql_type}")
    return dict(
        zip(inputs, (row[0] for row in df.select(expression(F.col("x"))).collect()))
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over a directory of extracts and return its schema and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        schema = [
            (name, str(dtype).lower())
            for name, dtype in zip(result.columns, result.types)
        ]
        return schema, _to_hashable_rows(result.to_arrow_table())


def assert_matches_sql(df, sql, data_dir):
    """Assert that schema and rows match the query's, with floating-point tolerance for doubles."""
    expected_schema, expected = run_sql(sql, data_dir)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
    ] == expected_schema
    actual = _to_hashable_rows(df.toArrow())

    def mask_floats(row):
        return tuple("double" if isinstance(value, float) else value for value in row)

    def extract_floats(rows):
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-12
    )
