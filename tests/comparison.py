"""Helpers for comparing a Spark result with a DuckDB result or another Spark result."""

import json
from collections import Counter
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from terrace.sources.inputs import SCHEMAS

# JSON string columns, compared ignoring differences in whitespace and escaping.
JSON_COLUMNS = {"raw_json", "attributes_qualities", "relationships_carers_data"}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def row_multiset(*expected: tuple) -> Counter:
    """Build a multiset of expected rows to compare with :func:`rows`."""
    return Counter(expected)


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == [
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    def normalize_value(name: str, value: object) -> object:
        if name in JSON_COLUMNS and isinstance(value, str):
            with suppress(ValueError):
                return json.dumps(json.loads(value), sort_keys=True)
        return (
            value.utctimetuple()[:6] + (value.microsecond,)
            if isinstance(value, datetime)
            else value
        )

    def sort_key(row: list) -> tuple[str, list[float]]:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    columns = [
        [normalize_value(name, value) for value in values]
        for name, values in table.to_pydict().items()
    ]
    return sorted(map(list, zip(*columns)), key=sort_key)
