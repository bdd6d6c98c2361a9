"""Tests that validate published exports with non-Spark readers."""

import csv

import pyarrow.parquet as pq
import pytest

from terrace.plans.catalog.duckdb_sql import EXPORTED_ROWS
from terrace.plans.catalog.records import KINDS
from terrace.plans.overview.queries import exports_publish
from tests.comparison import assert_tables_equal, run_sql


def read_csv_folder(folder):
    headers, row_count = set(), 0
    for path in folder.glob("*.csv"):
        with path.open(newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        headers.add(tuple(header))
        row_count += len(records)
    (header,) = headers
    return list(header), row_count


def read_parquet_folder(folder):
    table = pq.read_table(folder)
    return table.column_names, table.num_rows


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_manifest_matches_exported_files(spark, tmp_path, tables, request):
    data_dir = request.getfixturevalue(tables)
    manifest = {
        row.dataset: row
        for row in exports_publish(spark, data_dir, folder=str(tmp_path)).collect()
    }
    for row in manifest.values():
        reader = read_csv_folder if row.format == "csv" else read_parquet_folder
        assert reader(tmp_path / row.path) == (row.column_names, row.row_count)

    zone_codes = run_sql(data_dir, "SELECT zone_code FROM zones ORDER BY 1")[
        0
    ].to_pylist()
    dataset_names = run_sql(data_dir, EXPORTED_ROWS)["dataset"].to_pylist()
    assert manifest["od_matrix"].column_names == ["origin", *zone_codes]
    assert {name: row.row_count for name, row in manifest.items()} == {
        "trips": run_sql(data_dir, "FROM trips").num_rows,
        "od_matrix": len(zone_codes),
        **{
            name: dataset_names.count(name) for name in ("games", "genres", "platforms")
        },
    }


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_publish_is_idempotent(large_spark, tmp_path, tables, request):
    def read_csv_bytes(folder):
        return [path.read_bytes() for path in sorted(folder.glob("*.csv"))]

    single_run_dir = tmp_path / "once"
    rerun_dir = tmp_path / "twice"
    for publish_count, folder in enumerate((single_run_dir, rerun_dir), 1):
        exports_publish(
            large_spark,
            request.getfixturevalue(tables),
            folder=str(folder),
            publications=publish_count,
        )

    assert len(read_csv_bytes(rerun_dir / "od_matrix")) == 1
    for name in ("trips", "od_matrix"):
        assert read_csv_bytes(rerun_dir / name) == read_csv_bytes(single_run_dir / name)
    for name in KINDS:
        assert_tables_equal(
            pq.read_table(rerun_dir / name), pq.read_table(single_run_dir / name)
        )
