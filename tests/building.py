"""Helpers for building small test inputs and injecting job failures."""

import json
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.paths import StoragePath
from terrace.sources.inputs import SCHEMAS

Rows = Sequence[tuple | dict]


def march_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_single_column_df(
    spark: SparkSession, schema: str, values: Sequence
) -> DataFrame:
    return make_df(spark, schema, [(value,) for value in values])


def write_input_tables(data_dir: Path, **tables: Rows) -> str:
    """Add a file to each given input table, with a later mtime than existing files, and return the input folder."""
    for name, rows in tables.items():
        folder = data_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        file_index = len(list(folder.iterdir()))
        file = folder / f"part-{file_index}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), file)
        os.utime(file, (file.stat().st_mtime + file_index,) * 2)
    return str(data_dir)


def make_page_body(field: str, *records: object) -> str:
    return json.dumps({field: records})


@contextmanager
def stopped_at(
    dataset: str, publication: int = 1, just_after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or just after the nth publish of a dataset, and assert that the job raises."""
    original_touch, publish_count = StoragePath.touch, 0

    def touch_or_fail(path: StoragePath) -> None:
        nonlocal publish_count
        is_dataset_marker = f"/{dataset}/_published/" in path.uri()
        publish_count += is_dataset_marker
        should_fail = is_dataset_marker and publish_count == publication
        if just_after or not should_fail:
            original_touch(path)
        if should_fail:
            raise RuntimeError("the job was stopped")

    with patch.object(StoragePath, "touch", touch_or_fail), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield
