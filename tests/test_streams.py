"""Test that streaming output is independent of file arrival, micro-batch boundaries and job interruptions."""

import pytest

from terrace.errors import MissingSourceError
from terrace.plans.catalog.queries import catalog_bronze_ingest
from terrace.sources.versions import VersionedFolder
from terrace.streaming import loads, queries, tables
from tests.building import make_single_column_df, write_input_tables, stopped_at
from tests.comparison import assert_tables_equal, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.sql_cases import SQL_CASES

STREAM_CASES = [
    (queries.stream_catalog_append_new_keys, "catalog_pages", "raw/games"),
    (queries.stream_games_upsert, "catalog_pages", "latest_games"),
    (queries.stream_listings_replace, "listing_records", "latest_listings"),
    (queries.stream_od_matrix, "trips", "running_matrix"),
    (queries.stream_zone_hourly_trips, "trips", "zone_hours"),
]


@pytest.mark.parametrize(("stream", "streamed", "dataset"), STREAM_CASES)
def test_stream_matches_batch_result_after_replays_and_late_files(
    spark, warehouse, tmp_path, stream, streamed, dataset
):
    static_tables = generate_edge_case_tables()
    stream_rows = static_tables.pop(streamed)
    if stream is queries.stream_catalog_append_new_keys:
        stream_rows.sort(key=lambda page: page[1])
    batch_size = len(stream_rows) // 3

    def run_stream():
        return stream(spark, str(tmp_path), warehouse=warehouse, files_per_batch=1)

    write_input_tables(
        tmp_path, **static_tables, **{streamed: stream_rows[:batch_size]}
    )
    write_input_tables(tmp_path, **{streamed: stream_rows[batch_size : 2 * batch_size]})
    with stopped_at(dataset, publication=2):
        run_stream()
    with stopped_at(dataset, just_after=True):
        run_stream()
    write_input_tables(tmp_path, **{streamed: []})
    write_input_tables(tmp_path, **{streamed: stream_rows[2 * batch_size :]})

    expected = run_sql(tmp_path, SQL_CASES[stream])
    assert_tables_equal(run_stream(), expected)
    assert_tables_equal(run_stream(), expected)


def test_cross_batch_deduplication_reads_only_matching_period_partitions(
    spark, tmp_path
):
    def process_batch(load_id, *keys):
        batch_df = make_single_column_df(spark, "key int", keys).selectExpr(
            "key", "key div 10 AS period"
        )
        return sorted(
            row.key
            for row in loads.deduplicate_across_batches(
                batch_df, seen_keys, "key", "period", load_id
            ).collect()
        )

    seen_keys = VersionedFolder(spark, str(tmp_path), "key int, period bigint")
    assert [
        process_batch("a", 1, 1, 15),
        process_batch("b", 15, 19, 25),
        process_batch("c", 1, 19, 3),
    ] == [[1, 15], [19, 25], [3]]
    assert process_batch("c", 1, 19, 3) == [3]
    for file in tmp_path.glob("*/part=1/*.parquet"):
        file.write_text(
            "unreadable on purpose: the next batch has no business in this period"
        )
    assert process_batch("d", 1, 2, 25) == [2]


def test_stream_can_append_to_raw_table_written_by_batch_job(spark, warehouse, odd_dir):
    catalog_bronze_ingest(spark, odd_dir, warehouse=warehouse)
    appended_df = queries.stream_catalog_append_new_keys(
        spark, odd_dir, warehouse=warehouse
    )
    assert_tables_equal(
        appended_df, run_sql(odd_dir, SQL_CASES[queries.stream_catalog_append_new_keys])
    )


def test_lost_checkpoint_raises_instead_of_double_counting(spark, warehouse, odd_dir):
    table = tables.zone_hours(warehouse)
    table.merge(table.read(), "batch-0-of-an-earlier-stream")
    with pytest.raises(MissingSourceError, match="count every landed row again"):
        queries.stream_zone_hourly_trips(spark, odd_dir, warehouse=warehouse)
