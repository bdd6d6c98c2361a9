"""Test readers and atomic writers. The malformed pages and edge-case strings are synthetic test data."""

import csv
import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from terrace import runtime
from terrace.errors import DataQualityError, SettingsError, MissingSourceError
from terrace.sources.crawls import read_with_fallback
from terrace.sources.inputs import SCHEMAS
from terrace.sources.keyed import KeyedTable, MergingTable
from terrace.sources.loading import upsert_batch
from terrace.sources.matrix_file import read_matrix
from terrace.sources.pages import read_paged_json
from terrace.sources.runs import PendingRuns
from terrace.sources.versions import VersionedFolder
from terrace.sources.warehouse import (
    AppendTable,
    Warehouse,
    get_or_create_table,
    materialize,
)
from tests.building import (
    make_single_column_df,
    make_df,
    march_timestamp,
    make_page_body,
    stopped_at,
)
from tests.comparison import row_multiset, rows

_STRING_FRAGMENTS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "﻿",
    "NULL",
    "\\N",
    "é𝄞",
]
EDGE_CASE_STRINGS = [None, *map("".join, product(_STRING_FRAGMENTS, repeat=3))]


@pytest.mark.parametrize(
    ("max_records", "expected"), [(5, 5), (4, 4), (0, 0), (None, 6), (10**6, 6)]
)
def test_page_files_are_read_in_numeric_order_up_to_max_records(
    spark, tmp_path, max_records, expected
):
    bodies = {
        1: make_page_body("results", 1, 2),
        2: '{"results": [9, ',
        3: "{}",
        9: make_page_body("results", 3, 4),
    }
    for page_number, body in {**bodies, 10: make_page_body("results", 5, 6)}.items():
        (tmp_path / f"v2-page-{page_number}.json").write_text(body)
    records_df = read_paged_json(spark, str(tmp_path), "results", max_records).select(
        "seq", "raw_json"
    )
    assert rows(records_df) == row_multiset(
        *[(seq, str(seq)) for seq in range(1, expected + 1)]
    )


def test_crawls_stop_at_invalid_page_or_use_fallback(spark, caplog):
    valid_body = make_page_body("data", {"id": "live"})
    crawls = {
        1: [(200, valid_body), (500, valid_body), (200, valid_body)],
        2: [(200, valid_body[:-1]), (200, valid_body)],
        3: [(200, "{}")],
    }
    page_rows = [
        (0, march_timestamp(6), shelter_id, page_number, *page)
        for shelter_id in crawls
        for page_number, page in enumerate(crawls[shelter_id], 1)
    ]
    pages_df = make_df(spark, SCHEMAS["listing_pages"], page_rows)
    extraction = read_with_fallback(
        pages_df, make_df(spark, SCHEMAS["listing_fallback"], [(1, "{}"), (2, "{")])
    )
    assert rows(
        extraction.records.select("shelter_id", "source", "raw_json")
    ) == row_multiset((1, "live", '{"id":"live"}'), (2, "mock", "{}"))
    assert rows(extraction.crawls.select("shelter_id", "outcome")) == row_multiset(
        (1, "cut"), (2, "mock"), (3, "whole")
    )
    assert "1 were cut short and 1 fell back" in caplog.text

    assert (
        read_with_fallback(pages_df.filter("shelter_id != 2"), None).records.count()
        == 1
    )
    with pytest.raises(MissingSourceError, match="fallback sample is missing"):
        read_with_fallback(pages_df, None)


def test_failed_or_interrupted_write_preserves_existing_data(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "numbers"))
    folder.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        folder.replace(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('disk on fire')) AS id"
            )
        )
    with stopped_at("numbers"):
        folder.append(spark.range(5), "load.1")
    assert rows(VersionedFolder(spark, folder.path).read()) == row_multiset((0,), (1,))

    folder.append(spark.range(1), "load.1")
    folder.replace(folder.read().selectExpr("id + 10 AS id"))
    assert folder.append(spark.range(1), "load.1") is None
    assert rows(folder.read()) == row_multiset((10,), (11,), (10,))
    assert [version.load for version in folder.superseded()] == ["", "load.1"]


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    VersionedFolder(spark, str(tmp_path)).replace(spark.range(1))
    folder = VersionedFolder(spark, str(tmp_path))
    for row_count in (2, 3, 4):
        folder.replace(spark.range(row_count))
    assert [Path(version.path).exists() for version in folder.history()] == [
        True,
        False,
        True,
        True,
    ]
    assert (tmp_path / "notes.txt").exists()


def test_new_late_and_appended_runs_are_pending_until_marked_loaded(spark, warehouse):
    def get_pending_keys(*input_rows, mark_loaded=True):
        df = make_df(
            spark,
            "key int, run_at timestamp",
            [(key, march_timestamp(day)) for key, day in input_rows],
        )
        pending = PendingRuns(df, "key", warehouse, "job")
        if mark_loaded:
            pending.mark_loaded()
        return sorted(row.key for row in pending.rows.collect())

    assert (
        get_pending_keys((1, 2), (2, 3), mark_loaded=False)
        == get_pending_keys((1, 2), (2, 3))
        == [1, 2]
    )
    assert get_pending_keys((1, 2), (2, 3)) == []
    assert get_pending_keys((1, 2), (2, 3), (3, 1), (4, 2), (5, 4)) == [1, 3, 4, 5]


def test_read_matrix_supports_very_wide_files(spark, tmp_path):
    csv_values = ",".join(map(str, range(30_000)))
    (tmp_path / "matrix.csv").write_text(f"origin,{csv_values}\n0,{csv_values}\n")
    assert (
        read_matrix(spark, str(tmp_path), "a", "b", "n").filter("b = string(n)").count()
        == 30_000
    )


def test_published_tables_are_queryable_after_catalog_loss(spark, tmp_path):
    def open_tables():
        warehouse = Warehouse(spark, str(tmp_path / "a lake's root"), "lake")
        return AppendTable(warehouse, "raw", "log", "id bigint"), get_or_create_table(
            warehouse, "clean", "now", "id bigint"
        )

    def get_row_counts():
        return [
            spark.table(name).count() for name in ("lake_raw.log", "lake_clean.now")
        ]

    log_table, snapshot_table = open_tables()
    assert get_row_counts() == [0, 0]
    for row_count in (2, 3):
        log_table.append(spark.range(row_count))
        snapshot_table.replace(spark.range(row_count))
    assert get_row_counts() == [5, 3]

    for table in (log_table, snapshot_table):
        spark.sql(f"DROP TABLE {table.name}")
    open_tables()
    assert get_row_counts() == [5, 3]


def test_materialize_rejects_duplicate_keys_and_publishes_empty_reports(
    spark, warehouse
):
    materialize(spark.range(2), warehouse, "report", "ids", key="id")
    with pytest.raises(DataQualityError):
        materialize(
            make_single_column_df(spark, "id bigint", [1, 1, 1]),
            warehouse,
            "report",
            "ids",
            key="id",
        )
    assert spark.table(f"{warehouse.name}_report.ids").count() == 2
    assert (
        materialize(spark.range(0), warehouse, "report", "ids", key="id").count() == 0
    )


def test_keyed_table_supports_schema_evolution(spark, warehouse):
    def upsert(schema, data):
        table = KeyedTable(warehouse, "report", "cats", "id string", hashed="id")
        upsert_batch(table, make_df(spark, schema, data), "id")
        return table

    upsert("id string, tags array<string>", [("a", ["x"]), ("b", ["y"])])
    upsert("age int, id string", [(3, "a")])
    table = upsert("id string, never int", [])
    assert (
        rows(table.read())
        == rows(spark.table(table.name).drop("part"))
        == row_multiset(("a", None, 3), ("b", '["y"]', None))
    )


def test_merge_rewrites_only_affected_partitions_without_duplicating_keys(
    spark, tmp_path
):
    def merge(num_keys, load_id, buckets):
        table = KeyedTable(
            Warehouse(spark, str(tmp_path), buckets=buckets),
            "report",
            "sums",
            "id bigint, n bigint",
            hashed="id",
        )
        MergingTable.of_totals(table, "id").merge(
            spark.range(num_keys).selectExpr("id", "1L AS n"), load_id
        )
        return table

    initial_files = set(merge(40, "all", buckets=4).read().inputFiles())
    for _ in range(2):
        table = merge(1, "one", buckets=7)
    replaced_files = initial_files - set(table.read().inputFiles())
    assert (
        len({Path(file).parent for file in replaced_files}) == 1
        and len(table.partitions()) == 4
    )
    for df in (
        table.read(),
        VersionedFolder(spark, table.path).read(),
        spark.table(table.name).drop("part"),
    ):
        assert rows(df) == row_multiset((0, 2), *((key, 1) for key in range(1, 40)))


def test_unpartitioned_table_is_partitioned_on_next_upsert(spark, warehouse):
    warehouse.folder("report", "ids").replace(spark.range(20))
    table = KeyedTable(warehouse, "report", "ids", "id bigint", hashed="id")
    upsert_batch(table, spark.range(19, 21), "id")
    assert rows(table.read()) == rows(spark.range(21))


def test_scope_cleans_up_intermediate_data_but_keeps_result(spark):
    def list_scratch_dirs():
        shared_dir = Path(runtime.get_shared_dir(spark).removeprefix("file:"))
        return {*shared_dir.glob("**/rdd-*"), *shared_dir.glob("stage-*")}

    @runtime.self_contained
    def run_step():
        intermediate_dfs = runtime.run_concurrently(
            spark,
            lambda: runtime.pin(spark.range(2)),
            lambda: runtime.stage(spark.range(1))[0],
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    initial_dirs = list_scratch_dirs()
    result_df = run_step()
    assert len(list_scratch_dirs() - initial_dirs) == 1
    with runtime.scratch_scope():
        run_step()
    assert len(list_scratch_dirs() - initial_dirs) == 1 and result_df.count() == 3


def test_checkpoints_use_directory_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    runtime.pin(session.range(3))
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_staged_files_are_deleted_on_exit_even_on_failure(spark):
    with pytest.raises(KeyError), runtime.staged(spark.range(3)) as (
        staged_df,
        metrics,
    ):
        staged_files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert metrics == {"rows": 3} and all(file.exists() for file in staged_files)
        raise KeyError
    assert staged_files and not any(file.exists() for file in staged_files)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
