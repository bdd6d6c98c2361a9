"""Test catalog job behaviour beyond a single run's output. The truncated JSON is synthetic test data."""

import json
import logging
from datetime import UTC, date, datetime

from pyspark.sql.functions import lit

from terrace.cli import main
from terrace.plans.catalog import duckdb_sql, queries, raw_layer
from terrace.plans.catalog.pipeline import catalog_pipeline
from terrace.sources.inputs import SCHEMAS
from terrace.sources.pages import read_page_files
from tests.building import (
    make_df,
    write_input_tables,
    march_timestamp,
    make_page_body,
    stopped_at,
)
from tests.comparison import assert_tables_equal, row_multiset, rows, run_sql
from tests.odd_tables import generate_edge_case_tables


def make_raw_row(row_id, **record):
    return row_id, record["id"], json.dumps(record), march_timestamp(1)


def make_games_page(page_id, day, *game_ids):
    return (
        page_id,
        march_timestamp(day),
        "games",
        make_page_body(
            "results", *({"id": game_id, "name": f"day {day}"} for game_id in game_ids)
        ),
    )


def test_ingest_reports_counts_and_resumes_partial_run(spark, warehouse):
    table = raw_layer.open_raw_table(
        warehouse,
        "games",
        make_df(spark, SCHEMAS["raw_games"], [make_raw_row(40, id=1)]),
    )
    pages = [
        make_games_page(1, 3, 1, 2, 2, None),
        (2, march_timestamp(3), "games", '{"results": ['),
    ]

    def ingest():
        return raw_layer.ingest_pages(
            make_df(spark, SCHEMAS["catalog_pages"], pages), "games", table
        )

    assert ingest() == raw_layer.IngestReport(
        unreadable_pages=1, without_id=1, inserted=2, skipped=1
    )
    assert ingest().inserted == 0
    pages += [make_games_page(3, 3, 2), make_games_page(4, 10, 2, 3)]
    assert ingest().inserted == 2
    assert rows(spark.table(table.name).select("id", "source_id")) == row_multiset(
        (40, 1), (41, 2), (42, 2), (43, 2), (44, 3)
    )


def test_layers_run_as_separate_jobs_and_preserve_ids(
    spark, warehouse, tmp_path, caplog
):
    initial_row = make_raw_row(
        5, id=70, name="Kept", rating=4.66, ratings_count=5000, released="2015-05-19"
    )
    data_dir = write_input_tables(
        tmp_path, raw_games=[initial_row, (6, 9, '{"id": 9', march_timestamp(1))]
    )
    started_at = datetime.now(UTC)
    games_df = queries.catalog_silver_games(spark, data_dir, warehouse=warehouse)
    assert games_df.toArrow()["updated_at"][0].as_py() > started_at
    assert "1 unreadable and 0 without id" in caplog.text

    write_input_tables(tmp_path, catalog_pages=[make_games_page(1, 3, 8, 70)])
    queries.catalog_bronze_ingest(spark, data_dir, warehouse=warehouse)
    games_df = queries.catalog_silver_games(
        spark, data_dir, warehouse=warehouse, loaded_at=march_timestamp(4)
    )
    assert rows(games_df.drop("updated_at")) == row_multiset(
        (1, 70, "Kept", 4.66, 5000, date(2015, 5, 19)),
        (2, 8, "day 3", None, None, None),
    )
    existing_updated_at, inserted_updated_at = (
        games_df.toArrow().sort_by("id")["updated_at"].to_pylist()
    )
    assert existing_updated_at > started_at and inserted_updated_at == march_timestamp(
        4
    )


def test_raw_rows_are_parsed_once_unless_rows_arrive_out_of_order(
    spark, warehouse, tmp_path, caplog
):
    def run_silver_job(**input_tables):
        caplog.clear()
        data_dir = write_input_tables(tmp_path, **input_tables)
        return rows(
            queries.catalog_silver_games(spark, data_dir, warehouse=warehouse).select(
                "id", "source_id", "name"
            )
        )

    caplog.set_level(logging.INFO, "terrace")
    run_silver_job(raw_games=[make_raw_row(5, id=70, name="five")])
    assert run_silver_job(
        raw_games=[
            make_raw_row(6, id=70, name="six"),
            make_raw_row(7, id=71, name="seven"),
        ]
    ) == row_multiset((1, 70, "five"), (2, 71, "seven"))
    assert "of 2 raw rows" in caplog.text
    backfill_result = run_silver_job(
        raw_games=[
            make_raw_row(1, id=71, name="one"),
            make_raw_row(2, id=72, name="two"),
        ]
    )
    assert (
        backfill_result
        == row_multiset((1, 70, "five"), (2, 71, "one"), (3, 72, "two"))
        == run_silver_job()
    )
    assert "raw rows" not in caplog.text


def test_pipeline_loads_incrementally_and_rerun_writes_nothing(
    spark, warehouse, tmp_path, caplog
):
    tables = generate_edge_case_tables()
    pages = sorted(tables.pop("catalog_pages"), key=lambda page: page[1::-1])
    for batch in (
        {**tables, "catalog_pages": pages[: len(pages) // 2]},
        {"catalog_pages": pages[len(pages) // 2 :]},
    ):
        queries.catalog_end_to_end(
            spark, write_input_tables(tmp_path, **batch), warehouse=warehouse
        )
    caplog.clear()
    caplog.set_level(logging.INFO, "terrace")
    assert_tables_equal(
        queries.catalog_end_to_end(spark, str(tmp_path), warehouse=warehouse),
        run_sql(tmp_path, duckdb_sql.REPORT_RANKINGS),
    )
    assert "raw rows" not in caplog.text and "published" not in caplog.text


def test_pipeline_aborts_on_layer_failure_and_recovers_on_restart(
    spark, warehouse, odd_dir
):
    with stopped_at("clean/games"):
        queries.catalog_end_to_end(spark, odd_dir, warehouse=warehouse)
    assert not warehouse.holds("report", "genre_summary")

    result_df = queries.catalog_end_to_end(spark, odd_dir, warehouse=warehouse)
    assert_tables_equal(result_df, run_sql(odd_dir, duckdb_sql.REPORT_RANKINGS))
    bronze_df = queries.catalog_bronze_ingest(spark, odd_dir, warehouse=warehouse)
    assert_tables_equal(bronze_df, run_sql(odd_dir, duckdb_sql.RAW_ROWS_AFTER_INGEST))


def test_interrupted_upsert_preserves_previous_state(spark, warehouse, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        raw_games=[make_raw_row(40, id=1)],
        catalog_pages=[make_games_page(1, 3, 2)],
    )
    queries.games_upsert_changes(spark, data_dir, warehouse=warehouse)
    write_input_tables(tmp_path, catalog_pages=[make_games_page(2, 10, 3, 1)])
    with stopped_at("clean/tracked_games"):
        queries.games_upsert_changes(spark, data_dir, warehouse=warehouse)
    stored_df = spark.table(f"{warehouse.name}_clean.tracked_games")
    assert rows(stored_df.select("id", "name")) == row_multiset((40, ""), (41, "day 3"))

    for _ in range(2):
        games_df = queries.games_upsert_changes(
            spark, data_dir, warehouse=warehouse
        ).select("id", "source_id", "name")
        assert rows(games_df) == row_multiset(
            (40, 1, "day 10"), (41, 2, "day 3"), (42, 3, "day 10")
        )


def test_upserting_split_and_late_runs_matches_full_load_and_preserves_ids(
    spark, warehouse, tmp_path
):
    def make_named_page(page_id, day, name, *game_ids):
        return (
            page_id,
            march_timestamp(day),
            "games",
            make_page_body(
                "results", *({"id": game_id, "name": name} for game_id in game_ids)
            ),
        )

    data_dir = write_input_tables(tmp_path, raw_games=[make_raw_row(40, id=1)])
    for page in [
        (5, 10, "second page", 2, 3),
        (4, 10, "first page", 3, 4),
        (6, 10, "third page", 4),
        (1, 3, "older", 1, 2, 5),
    ]:
        games_df = queries.games_upsert_changes(
            spark,
            write_input_tables(tmp_path, catalog_pages=[make_named_page(*page)]),
            warehouse=warehouse,
        )
    assert rows(games_df.select("id", "source_id", "name")) == row_multiset(
        (40, 1, "older"),
        (41, 2, "second page"),
        (42, 3, "first page"),
        (43, 4, "first page"),
        (44, 5, "older"),
    )
    assert_tables_equal(
        games_df.drop("id"), queries.games_upsert_changes(spark, data_dir).drop("id")
    )
    assert (
        queries.games_upsert_changes(spark, data_dir, warehouse=warehouse).inputFiles()
        == games_df.inputFiles()
    )


def test_late_arriving_run_splits_version_after_interrupted_write(
    spark, warehouse, tmp_path
):
    def update_history(*snapshots):
        pages = [
            (
                day,
                march_timestamp(day),
                "games",
                make_page_body("results", {"id": 1, "name": name}),
            )
            for day, name in snapshots
        ]
        history_df = queries.games_version_history(
            spark,
            write_input_tables(tmp_path, catalog_pages=pages),
            warehouse=warehouse,
        )
        return [
            tuple(row.values())
            for row in history_df.drop("rating", "ratings_count")
            .sort("source_id", "version")
            .toArrow()
            .to_pylist()
        ]

    write_input_tables(
        tmp_path, raw_games=[make_raw_row(1, id=1, name="a"), make_raw_row(2, id=2)]
    )
    unchanged_row = (2, 1, None, march_timestamp(1), None)
    assert update_history((1, "same time"), (9, "a")) == [
        (1, 1, "a", march_timestamp(1), None),
        unchanged_row,
    ]
    with stopped_at("clean/game_versions"):
        update_history((5, "b"))
    expected = [
        (1, 1, "a", march_timestamp(1), march_timestamp(5)),
        (1, 2, "b", march_timestamp(5), march_timestamp(9)),
        (1, 3, "a", march_timestamp(9), None),
        unchanged_row,
    ]
    assert update_history() == update_history() == expected


def test_duplicate_rows_in_stored_report_fail_quality_checks(spark, warehouse, odd_dir):
    report_df = queries.catalog_top_rated_games(spark, odd_dir, warehouse=warehouse)
    assert main(["catalog_report_key_tests", warehouse.root], spark) == 0
    warehouse.folder("report", "top_rated_games").append(report_df)
    assert main(["catalog_report_key_tests", warehouse.root], spark) == 1
    result_df = queries.catalog_quality_tests(
        spark, odd_dir, warehouse=warehouse
    ).filter("subject = 'top_rated_games'")
    assert rows(result_df.select("test", "failures")) == row_multiset(
        ("id_not_null", 0), ("id_unique", report_df.count())
    )


def test_ingest_rejects_string_elements_and_matches_load_audit(spark, tmp_path):
    body = make_page_body("results", '{"id":7}', {"id": 8}, "hello")
    data_dir = write_input_tables(
        tmp_path,
        catalog_pages=[(1, march_timestamp(3), "games", body)],
        raw_games=[],
        raw_genres=[],
        raw_platforms=[],
    )
    assert rows(
        queries.catalog_bronze_ingest(spark, data_dir).select("source_id")
    ) == row_multiset((8,))
    assert rows(
        queries.catalog_load_audit(spark, data_dir).select("inserted", "rejected")
    ) == row_multiset((1, 2))
    assert rows(
        queries.catalog_capped_read(spark, data_dir).select("seq", "source_id")
    ) == row_multiset((1, None), (2, 8), (3, None))


def test_coerces_integral_counts_and_rejects_float_ids_and_malformed_json(
    spark, tmp_path
):
    payloads = [
        '{"id":1,"ratings_count":150.0}',
        '{"id":2,"ratings_count":1.5e2}',
        '{"id":3,"ratings_count":150.5}',
        '{"id":4.0}',
        '{"id":5,"name":"a"}],"x":[1',
        '{"id":6},{"id":7}',
        '{"id":8}]}',
    ]
    data_dir = write_input_tables(
        tmp_path,
        raw_games=[
            (n, n, payload, march_timestamp(1)) for n, payload in enumerate(payloads)
        ],
    )
    assert rows(
        queries.catalog_silver_games(spark, data_dir).select(
            "source_id", "ratings_count"
        )
    ) == row_multiset((1, 150), (2, 150), (3, None))
    write_input_tables(
        tmp_path,
        catalog_pages=[
            (
                1,
                march_timestamp(3),
                "games",
                make_page_body("results", {"id": 1, "ratings_count": 150}),
            )
        ],
    )
    assert queries.catalog_missed_updates(spark, data_dir).collect() == []


def test_record_limit_can_be_disabled(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        catalog_pages=[make_games_page(1, 3, *range(1_200)), make_games_page(2, 10, 1)],
    )
    assert queries.catalog_capped_read(spark, data_dir).count() == 1_001
    seq_df = queries.catalog_capped_read(spark, data_dir, max_records=None).select(
        "seq"
    )
    assert rows(seq_df) == row_multiset((1,), *[(seq,) for seq in range(1, 1_201)])


def test_page_files_bootstrap_catalog_and_reports_read_stored_tables(
    spark, warehouse, tmp_path
):
    for day in (3, 10):
        platform_links = [{"platform": {"id": 1}}]
        game = {
            "id": day,
            "name": "Game",
            "rating": day / 2,
            "ratings_count": 101,
            "platforms": platform_links,
        }
        pages_dir = tmp_path / str(day)
        pages_dir.mkdir()
        (pages_dir / "page-1.json").write_text(make_page_body("results", game))
        pages_df = read_page_files(spark, str(pages_dir)).selectExpr(
            "page_no AS page_id", "'games' AS endpoint", "body"
        )
        catalog_pipeline(
            pages_df.withColumn("run_at", lit(march_timestamp(day))), warehouse
        )
        assert rows(
            queries.catalog_page_files(spark, str(pages_dir)).select("seq", "source_id")
        ) == row_multiset((1, day))

    top_games_df = queries.platform_top_games(
        spark, str(tmp_path / "nothing landed"), warehouse=warehouse
    )
    assert rows(
        top_games_df.select("platform_id", "place", "source_id")
    ) == row_multiset((1, 1, 10), (1, 2, 3))
    assert all("/clean/" in file for file in top_games_df.inputFiles())
