"""Tests for flow job outputs and recovery from interrupted runs."""

import csv
import logging
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from terrace.operators import skew
from terrace.plans.flows import duckdb_sql, queries
from terrace.plans.flows.pipeline import daily_flows
from terrace.plans.overview.queries import exports_paths
from terrace.sources.inputs import read_input
from tests.building import write_input_tables, march_timestamp, stopped_at
from tests.comparison import assert_tables_equal, row_multiset, rows, run_sql

ZONES = [("B",), ("A",), ("C",)]


def make_trip(scan_id, origin, destination, started=3, received=3):
    return (
        scan_id,
        None,
        None,
        origin,
        destination,
        march_timestamp(started),
        None,
        march_timestamp(received),
    )


def read_exported_csvs(warehouse, dataset):
    export_dir = Path(
        urlparse(
            dict(exports_paths(warehouse.spark, warehouse.root).collect())[dataset]
        ).path
    )
    return [
        list(csv.reader(path.read_text().splitlines()))
        for path in export_dir.glob("*.csv")
    ]


def test_matrix_export_is_square_sorted_and_overwritten_on_rerun(
    spark, warehouse, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "terrace")
    data_dir = write_input_tables(
        tmp_path,
        zones=ZONES,
        trips=[make_trip(1, "A", "B"), make_trip(2, "A", "A"), make_trip(3, "A", "Z")],
    )
    queries.od_matrix_end_to_end(spark, data_dir, warehouse=warehouse)
    write_input_tables(tmp_path, trips=[make_trip(4, "A", "B")])
    queries.od_matrix_end_to_end(spark, data_dir, warehouse=warehouse)

    assert read_exported_csvs(warehouse, "od_matrix") == [
        [["origin", *"ABC"], [*"A020"], [*"B000"], [*"C000"]]
    ]
    trip_files = read_exported_csvs(warehouse, "trips")
    assert {header[0] for header, *_ in trip_files} == {"scan_id"}
    assert sorted(record[0] for _, *records in trip_files for record in records) == [
        *"1234"
    ]
    assert "of 4 raw trips, 3 remain" in caplog.text


def test_wide_matrix_matches_long_format(spark, odd_dir):
    wide_df = queries.od_matrix_wide(spark, odd_dir)
    matrix_rows = wide_df.collect()
    zone_codes = wide_df.columns[1:]
    assert [row[0] for row in matrix_rows] == zone_codes == sorted(zone_codes)
    cells = [
        (row[0], destination, trip_count)
        for row in matrix_rows
        for destination, trip_count in zip(zone_codes, row[1:])
    ]
    assert cells == sorted(
        tuple(cell.values())
        for cell in run_sql(odd_dir, duckdb_sql.MATRIX_CELLS).to_pylist()
    )


def test_valid_and_quarantined_rows_reconcile_with_input(spark, warehouse, odd_dir):
    queries.od_matrix_validated(spark, odd_dir, warehouse=warehouse)
    valid_df, rejected_df = (
        spark.table(f"{warehouse.name}_clean.{name}_trips")
        for name in ("valid", "quarantined")
    )
    assert_tables_equal(
        valid_df.union(rejected_df.drop("reason")), read_input(spark, odd_dir, "trips")
    )
    reason_counts_sql = f"""
        WITH scans AS ({duckdb_sql.SCAN_STATUSES})
        SELECT status AS reason, count(*) AS count FROM scans WHERE status <> 'valid' GROUP BY ALL
        UNION ALL SELECT 'repeated_row', sum(copies - 1)::BIGINT FROM scans
    """
    assert_tables_equal(
        rejected_df.groupBy("reason").count(), run_sql(odd_dir, reason_counts_sql)
    )


@pytest.mark.parametrize("copies", [1, 2, 4, 8])
def test_only_first_occurrence_of_scan_keeps_its_status(
    spark, warehouse, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    status_by_scan = {
        (1, 7, None, "A", "B"): "valid",
        (2, 7, None, "A", "B"): "duplicate_scan",
        (3, None, None, "A", "A"): "same_zone",
        (4, None, None, "A", ""): "unknown_zone",
        (None, None, None, None, None): "null_zone",
    }
    data_dir = write_input_tables(
        tmp_path, zones=ZONES, trips=[*status_by_scan] * copies
    )
    matrix_df = queries.od_matrix_validated(spark, data_dir, warehouse=warehouse)

    invalid_rows = [
        (*scan, status) for scan, status in status_by_scan.items() if status != "valid"
    ]
    duplicate_rows = [(*scan, "repeated_row") for scan in status_by_scan] * (copies - 1)
    quarantine_df = warehouse.folder("clean", "quarantined_trips").read()
    assert quarantine_df.columns == [
        *read_input(spark, data_dir, "trips").columns,
        "reason",
    ]
    assert rows(
        quarantine_df.select(*quarantine_df.columns[:5], "reason")
    ) == row_multiset(*invalid_rows, *duplicate_rows)
    assert rows(matrix_df.filter("trips + rejected > 0")) == row_multiset(
        ("A", "B", 1, 2 * copies - 1), ("A", "A", 0, copies)
    )


def test_incremental_load_counts_trips_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    def run_incremental_load():
        counts_df = queries.od_daily_incremental(spark, data_dir, warehouse=warehouse)
        return rows(counts_df.selectExpr("day(trip_date)", "trips", "last_load"))

    data_dir = write_input_tables(
        tmp_path,
        zones=ZONES,
        trips=[
            make_trip(1, "A", "B"),
            make_trip(2, "A", "B", 4, 4),
            make_trip(3, "A", "B", 3, 17),
        ],
    )
    with stopped_at("daily_flows", just_after=True):
        run_incremental_load()
    assert (
        run_incremental_load()
        == run_incremental_load()
        == row_multiset((3, 2, 2), (4, 1, 1))
    )
    write_input_tables(tmp_path, trips=[make_trip(4, "A", "B", started=4, received=20)])
    assert run_incremental_load() == row_multiset((3, 2, 2), (4, 2, 3))

    # Add trips received before the cutoff and before, at and after the high-water mark, in a file with an old mtime.
    write_input_tables(
        tmp_path,
        trips=[
            make_trip(5 + i, "A", "B", started=4, received=day)
            for i, day in enumerate((5, 18, 20, 21))
        ],
    )
    os.utime(tmp_path / "trips.parquet" / "part-2.parquet", (10**9, 10**9))
    with stopped_at("daily_flows", publication=2):
        run_incremental_load()
    assert (
        run_incremental_load()
        == run_incremental_load()
        == row_multiset((3, 2, 2), (4, 6, 5))
    )
    unchanged_file, _ = sorted(daily_flows(warehouse).read().inputFiles())
    assert "/00000002-" in unchanged_file


def test_infers_destination_from_next_trip_on_same_card(spark, tmp_path):
    def make_card_trip(scan_id, card_id, origin, destination, started, ticket_id=None):
        return (
            scan_id,
            ticket_id,
            card_id,
            origin,
            destination,
            started,
            None,
            march_timestamp(9),
        )

    trips = [
        *[make_card_trip(1, 7, "A", None, march_timestamp(3))] * 2,
        make_card_trip(2, 7, "B", "nowhere", march_timestamp(4), ticket_id=1),
        make_card_trip(3, 7, "C", None, march_timestamp(4), ticket_id=1),
        make_card_trip(4, 7, "B", None, march_timestamp(4, 1)),
        make_card_trip(5, 7, "A", None, march_timestamp(5, 1, 1)),
        make_card_trip(6, 8, "C", None, march_timestamp(5, 2)),
        make_card_trip(7, 8, "c", None, march_timestamp(5, 2)),
        make_card_trip(8, None, "A", None, march_timestamp(3)),
        make_card_trip(9, 7, "A", None, None),
    ]
    inferred_df = queries.trips_infer_destinations(
        spark, write_input_tables(tmp_path, zones=ZONES, trips=trips)
    ).drop("card_id", "origin")
    assert rows(inferred_df) == row_multiset(
        (1, 2, "B"),
        (2, 4, None),
        (6, 7, None),
        *((scan_id, None, None) for scan_id in (4, 5, 8, 9)),
    )
