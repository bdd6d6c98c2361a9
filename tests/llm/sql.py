"""Helper for running DuckDB SQL on a single corpus table."""

from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql_on_table(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the given table registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        return pa.table(connection.sql(sql))
