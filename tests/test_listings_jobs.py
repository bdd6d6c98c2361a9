"""Tests for listings job side effects, reruns and failure handling."""

import json
import logging

import pandas as pd
import pytest

from terrace.errors import DataQualityError, SettingsError, MissingSourceError
from terrace.functions.names import normalized_name
from terrace.plans.listings import duckdb_sql, pipeline, queries
from terrace.plans.listings.dashboard import listings_report
from terrace.plans.listings.settings import ListingsSettings
from terrace.sources.inputs import SCHEMAS, read_input
from terrace.sources.versions import VersionedFolder
from tests.building import (
    make_df,
    write_input_tables,
    march_timestamp,
    make_page_body,
    stopped_at,
)
from tests.comparison import assert_tables_equal, row_multiset, rows, run_sql


def make_cat_listing(key, name, **attributes):
    return {"id": key, "attributes": {"name": name, **attributes}}


def make_listing_page(day, shelter_id, *records, status=200):
    return (
        day * 100 + shelter_id,
        march_timestamp(day),
        shelter_id,
        1,
        status,
        make_page_body("data", *records),
    )


def make_listing_record(record_no, day, key, name, shelter_id=1):
    return record_no, march_timestamp(day), shelter_id, "cats", key, {"name": name}


def test_partial_and_late_arriving_runs_match_full_load(spark, warehouse, tmp_path):
    def make_numbered_page(page_no, day, shelter_id, *records, status=200):
        return (
            day * 100 + shelter_id * 10 + page_no,
            march_timestamp(day),
            shelter_id,
            page_no,
            status,
            make_page_body("data", *records),
        )

    batches = [
        [
            make_numbered_page(1, 7, 2, make_cat_listing("a", "second shelter")),
            make_numbered_page(
                3,
                7,
                2,
                make_cat_listing("c", "after a hole"),
                make_cat_listing("d", "after a hole"),
            ),
        ],
        [
            make_numbered_page(
                1,
                7,
                1,
                make_cat_listing("a", "first shelter"),
                make_cat_listing("b", "rest of the run"),
            ),
            make_numbered_page(2, 7, 3, status=500),
        ],
        [
            make_numbered_page(
                1, 6, 1, make_cat_listing("a", "older"), make_cat_listing("c", "older")
            )
        ],
        [
            make_numbered_page(2, 7, 2, status=500),
            make_numbered_page(1, 7, 3, make_cat_listing("e", "no sample after all")),
        ],
    ]
    data_dir = write_input_tables(
        tmp_path, listing_fallback=[(1, json.dumps(make_cat_listing("s", "sample")))]
    )
    for pages in batches:
        serving_df = queries.listings_end_to_end(
            spark,
            write_input_tables(tmp_path, listing_pages=pages),
            warehouse=warehouse,
        )
        assert_tables_equal(serving_df, run_sql(data_dir, duckdb_sql.SERVED_FROM_PAGES))
        assert_tables_equal(
            queries.listings_stored_sources(spark, "", warehouse=warehouse),
            run_sql(data_dir, duckdb_sql.DATA_SOURCES),
        )
    assert rows(serving_df.select("id", "attributes_name")) == row_multiset(
        ("a", "first shelter"),
        ("b", "rest of the run"),
        ("c", "older"),
        ("e", "no sample after all"),
    )
    assert rows(
        warehouse.folder("clean", "listings").read().select("id")
    ) == row_multiset(("a",), ("b",), ("e",))


def test_no_source_is_reported_before_the_first_load(spark, warehouse):
    assert (
        queries.listings_stored_sources(spark, "", warehouse=warehouse).collect() == []
    )


def test_duplicate_json_keys_use_last_value_with_default_session_config(
    spark, tmp_path
):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    record_json = r"""{"id":"a","attributes":{"sex":{"x":1},"name":"{\"sex\":","s\u0065x" : "Male"},"sex":"own"}"""
    data_dir = write_input_tables(
        tmp_path,
        listing_pages=[
            (1, march_timestamp(6), 1, 1, 200, f'{{"data":[{record_json},"hello"]}}')
        ],
    )
    drift_df = (
        queries.listings_field_drift(spark, data_dir)
        .where("records > 0")
        .select("field", "records")
    )
    assert rows(drift_df) == row_multiset(
        ("id", 1), ("attributes_name", 1), ("attributes_sex", 1), ("sex", 1)
    )
    flattened_df = queries.listings_flatten_inferred(spark, data_dir).drop(
        "page_id", "run_at", "shelter_id"
    )
    assert rows(flattened_df) == row_multiset(
        (1, '{"sex":', "Male", "a", "own"), (2, None, None, None, None)
    )
    assert rows(
        queries.listings_coerce_numbers(spark, data_dir).select("id")
    ) == row_multiset(("a",), (None,))
    extracted_rows = (
        queries.listings_extract_with_fallback(spark, data_dir).sort("seq").collect()
    )
    assert [json.loads(row.raw_json) for row in extracted_rows] == [
        json.loads(record_json),
        "hello",
    ]


def test_empty_runs_and_reruns_write_no_new_versions(
    spark, warehouse, tmp_path, caplog
):
    data_dir = write_input_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(6, 1, make_cat_listing("a", "Ada")),
            make_listing_page(7, 1),
        ],
    )
    for _ in range(2):
        assert (
            queries.listings_end_to_end(spark, data_dir, warehouse=warehouse).count()
            == 1
        )
    for layer in ("raw", "clean", "report"):
        assert (
            len(VersionedFolder(spark, warehouse.path(layer, "listings")).history())
            == 1
        )
    assert "gave no records" in caplog.text
    assert "configured fields are missing: attributes_agestring" in caplog.text


def test_missing_fallback_fails_before_any_write(spark, warehouse, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(6, 1, make_cat_listing("a", "Ada")),
            make_listing_page(6, 2, status=503),
        ],
    )
    with pytest.raises(MissingSourceError):
        queries.listings_end_to_end(spark, data_dir, warehouse=warehouse)
    assert not warehouse.holds("raw", "listings")


def test_fallback_loads_from_file_and_dashboard_reads_serving_table(
    spark, warehouse, tmp_path
):
    data_dir = write_input_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(6, 1, make_cat_listing("a", "Ada")),
            make_listing_page(6, 2, status=503),
        ],
    )
    (tmp_path / "sample.json").write_text(
        json.dumps(
            [make_cat_listing("s", "Sam", sex="Male"), make_cat_listing("s", "thin")],
            indent=2,
        )
    )
    (tmp_path / "listings.toml").write_text(
        f'fallback_path = "{tmp_path}/sample.json"\ntable = "cats"'
    )
    settings = ListingsSettings.from_toml(str(tmp_path / "listings.toml"))

    serving_df = queries.listings_end_to_end(
        spark, data_dir, warehouse=warehouse, settings=settings
    )
    assert rows(serving_df.select("attributes_name", "source")) == row_multiset(
        ("Ada", "live"), ("Sam", "mock")
    )
    metrics_df = queries.listings_dashboard(
        spark, data_dir, warehouse=warehouse, table="cats"
    )
    assert rows(metrics_df.where("panel = 'sex'")) == row_multiset(
        ("sex", "Male", 50), ("sex", "Unknown", 50)
    )


@pytest.mark.parametrize(
    "fields",
    [[], ["id", "attributes_foster_home_days", "attributes_qualities", "never_sent"]],
)
def test_settings_control_fields_paths_and_deduplication(
    spark, warehouse, tmp_path, fields
):
    fostered_listing = make_cat_listing(
        "a", "Ada", qualities=["calm"], **{"Foster Home": {"days": 3}}
    )
    earlier_listing = make_cat_listing("b", "Bo", foster_home={"days": "many"})
    data_dir = write_input_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(6, 1, earlier_listing),
            make_listing_page(7, 1, fostered_listing, make_cat_listing("a", "repeat")),
        ],
    )
    settings = ListingsSettings(
        fields, deduplicate=False, clean_path=str(tmp_path / "cleaned"), table="cats"
    )
    serving_df = queries.listings_end_to_end(
        spark, data_dir, warehouse=warehouse, settings=settings
    )
    assert ("attributes_name" in serving_df.columns) == (not fields)
    selected_df = serving_df.select(
        "id", "attributes_foster_home_days", "attributes_qualities"
    )
    assert rows(selected_df) == row_multiset(
        ("a", "3", '["calm"]'), ("b", "many", None)
    )
    assert VersionedFolder(spark, settings.clean_path).read().count() == 2


@pytest.mark.parametrize(
    "text",
    [
        'fields = ["attributes_name"]',
        'fields = ["id", "attributes.ageGroup"]',
        'fields = "id"',
        'deduplicate = "yes"',
        'raw_path = "x"\nclean_path = "x/"',
        'table = "a b"',
        "colour = 1",
        "not toml",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "listings.toml").write_text(text)
    with pytest.raises(SettingsError):
        ListingsSettings.from_toml(str(tmp_path / "listings.toml"))


def test_save_cleaned_runs_overwrites_only_runs_in_batch(spark, tmp_path, caplog):
    def clean_and_save(*records):
        saved_df = pipeline.save_cleaned_runs(
            make_df(spark, SCHEMAS["listing_records"], records), str(tmp_path)
        )
        return rows(saved_df.select("record_no", "attributes_name"))

    caplog.set_level(logging.INFO, "terrace")
    clean_and_save(
        make_listing_record(1, 1, "a", "first"),
        make_listing_record(2, 2, "a", "second"),
        make_listing_record(3, 2, "a", "repeat"),
    )
    assert "kept 2 listing records and dropped 1 duplicates" in caplog.text
    assert (
        clean_and_save(make_listing_record(4, 2, "b", "corrected"))
        == clean_and_save()
        == row_multiset((1, "first"), (4, "corrected"))
    )

    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.superseded() == []
    assert clean_and_save(make_listing_record(5, 1, "a", "again")) == row_multiset(
        (5, "again"), (4, "corrected")
    )
    assert folder.superseded() == folder.history()[:1]


def test_stored_runs_load_atomically(spark, warehouse, odd_dir):
    records_df = read_input(spark, odd_dir, "listing_records")
    pipeline.load_stored_runs(
        records_df.where(
            records_df.run_at == records_df.agg({"run_at": "min"}).scalar()
        ),
        warehouse,
    )
    with stopped_at("report/stored_listings"):
        queries.listings_gold_replace(spark, odd_dir, warehouse=warehouse)
    assert (
        spark.table(f"{warehouse.name}_report.stored_listings")
        .select("run_at")
        .distinct()
        .count()
        == 1
    )
    for _ in range(2):
        serving_df = queries.listings_gold_replace(spark, odd_dir, warehouse=warehouse)
        assert_tables_equal(
            serving_df, run_sql(odd_dir, duckdb_sql.SERVED_FROM_RECORDS)
        )
    with pytest.raises(DataQualityError, match="no column id"):
        pipeline.load_stored_runs(
            read_input(spark, odd_dir, "listing_records").drop("id"), warehouse
        )


def test_refresh_updates_only_stale_shelters_that_return_data(
    spark, warehouse, tmp_path
):
    stored_records = [
        make_listing_record(shelter_id, day, "a", "stored", shelter_id)
        for shelter_id, day in ((1, 5), (2, 4), (3, 4))
    ]
    pages = [
        make_listing_page(6, 1, make_cat_listing("a", "new")),
        make_listing_page(6, 2, make_cat_listing("a", "new")),
        make_listing_page(6, 3),
        make_listing_page(6, 4, status=None),
    ]
    fallback_records = [(1, json.dumps(make_cat_listing("s", "sample")))]
    data_dir = write_input_tables(
        tmp_path,
        listing_records=stored_records,
        listing_pages=pages,
        listing_fallback=fallback_records,
    )

    def refresh():
        result_df = queries.listings_refresh_when_stale(
            spark, data_dir, warehouse=warehouse
        )
        return [row.outcome for row in sorted(result_df.collect())]

    assert refresh() == ["skipped", "live", "failed", "mock"]
    assert refresh() == ["skipped", "skipped", "failed", "skipped"]
    listings_df = spark.table(f"{warehouse.name}_report.shelter_listings").select(
        "shelter_id", "attributes_name"
    )
    assert rows(listings_df) == row_multiset(
        (1, "stored"), (2, "new"), (3, "stored"), (4, "sample")
    )
    refreshes_df = spark.table(f"{warehouse.name}_report.shelter_refreshes").where(
        "source != 'stored'"
    )
    assert rows(refreshes_df.select("shelter_id", "source")) == row_multiset(
        (2, "live"), (4, "mock")
    )

    write_input_tables(
        tmp_path,
        listing_pages=[
            make_listing_page(9, 1, make_cat_listing("a", "newer")),
            make_listing_page(12, 2, make_cat_listing("a", "newest")),
        ],
    )
    assert refresh() == ["live", "failed", "failed", "failed"]
    assert refresh() == ["failed", "live", "failed", "failed"]


def test_refresh_without_fallback_fails_only_for_unavailable_shelter(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        listing_records=[],
        listing_pages=[
            make_listing_page(6, 1, make_cat_listing("a", "Ada")),
            make_listing_page(6, 2, status=500),
        ],
    )
    outcomes_df = queries.listings_refresh_when_stale(spark, data_dir).select(
        "shelter_id", "outcome"
    )
    assert rows(outcomes_df) == row_multiset((1, "live"), (2, "failed"))


def test_filters_apply_to_every_panel_and_missing_columns_read_as_null(spark, caplog):
    cats_df = make_df(
        spark,
        "attributes_agegroup string, attributes_sex string",
        [("Baby", None), ("Adult", "Male")],
    )
    metrics = {
        (panel, label): value
        for panel, label, value in listings_report(
            cats_df, {"ageGroup": "Baby"}
        ).collect()
    }
    assert {key: value for key, value in metrics.items() if value} == {
        ("kpi", "total"): 1,
        ("age", "Baby"): 1,
        ("sex", "Unknown"): 100,
    }
    assert "attributes_breedprimary" in caplog.text


def test_raw_envelopes_round_trip_to_source_records(spark, odd_dir):
    envelopes_df = queries.listings_raw_envelopes(spark, odd_dir)
    parsed_df = envelopes_df.selectExpr(
        f"from_json(raw_json, '{SCHEMAS['listing_records']}') AS record", "*"
    )
    assert parsed_df.where(
        "NOT (source_id <=> record.id AND ingested_at = record.run_at)"
    ).isEmpty()
    assert_tables_equal(
        parsed_df.select("record.*"), read_input(spark, odd_dir, "listing_records")
    )


def test_inferred_columns_match_pandas_json_normalize(spark, sample_dir):
    json_records = run_sql(
        sample_dir, f"WITH {duckdb_sql.LANDED} SELECT doc FROM landed"
    )["doc"].to_pylist()
    expected = (
        pd.json_normalize(list(map(json.loads, json_records)))
        .rename(columns=normalized_name)
        .count()
    )
    flattened_df = queries.listings_flatten_inferred(spark, sample_dir).drop(
        "page_id", "page_position", "run_at", "shelter_id"
    )
    assert (
        flattened_df.toArrow().to_pandas().count().to_dict()
        == expected[expected > 0].to_dict()
    )
