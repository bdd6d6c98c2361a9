"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from terrace.plans.care import queries as care
from terrace.plans.catalog import queries as catalog
from terrace.plans.flows import queries as flows
from terrace.plans.flows.validation import get_rejected_rows, validate_trips
from terrace.plans.listings import queries as listings
from terrace.runtime import ROWS_PER_TASK, staged
from terrace.sources.inputs import read_input


@pytest.fixture
def plan(large_spark, odd_dir, capsys):
    def explain(query):
        query(large_spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        flows.od_by_time_of_day,
        flows.od_flow_counts,
        flows.trips_validation,
        catalog.games_alphabetical_index,
        catalog.platform_overlap_matrix,
        listings.listings_extract_with_fallback,
        listings.listings_field_drift,
        listings.listings_facet_cube,
        care.care_missing_with_placement,
    ],
)
def test_plan_avoids_cartesian_joins_python_udfs_and_single_partition_stages(
    plan, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan(query)
    )


def test_od_matrix_uses_column_pruning_and_partial_aggregation(plan):
    plan_text = plan(flows.od_matrix_long)
    assert "ReadSchema: struct<origin:string,destination:string>" in plan_text
    assert "partial_count" in plan_text


def test_quarantine_uses_one_full_scan_and_pushes_down_skew_filter(
    large_spark, odd_dir, capsys
):
    trips_df, zones_df = (
        read_input(large_spark, odd_dir, name) for name in ("trips", "zones")
    )
    with staged(validate_trips(trips_df, zones_df)) as (validated_df, _):
        get_rejected_rows(validated_df).explain("formatted")
    pushed_filters = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        len(
            [
                filters
                for filters in pushed_filters
                if f"GreaterThan(copies,{ROWS_PER_TASK})" not in filters
            ]
        )
        == 1
    )


def test_facet_search_deduplicates_before_shuffle_and_prunes_description(plan):
    plan_text = plan(listings.listings_facet_search)
    assert re.search(r"row_number\(\), 1, Partial", plan_text)
    assert "descriptionText" not in plan_text


def test_json_is_parsed_once_despite_multiple_filters(plan):
    (parsing_step,) = [
        line
        for line in plan(catalog.games_ranked_page).splitlines()
        if "from_json" in line
    ]
    # The second from_json call is the fallback for records that the first fails to parse.
    assert (
        "explode(array(coalesce(" in parsing_step
        and parsing_step.count("from_json") == 2
    )


def test_code_filters_are_pushed_down_to_scan(plan):
    assert "PushedFilters: [In(ethnic" in plan(care.care_ethnicity_not_stated)
