"""Test reports against hand-calculated results, as a check independent of the DuckDB SQL.

The game, cat and child records are synthetic test data.
"""

import json
from datetime import date

import pytest

from terrace.plans.care import queries as care
from terrace.plans.catalog import queries as catalog
from terrace.plans.flows import queries as flows
from terrace.plans.listings import queries as listings
from tests.building import write_input_tables, march_timestamp


def raw(*records):
    return [
        (row_id, record["id"], json.dumps(record), march_timestamp(1))
        for row_id, record in enumerate(records)
    ]


def make_game(key, rating, ratings_count, released, platform_ids, genre_ids):
    links = {
        "platforms": [{"platform": {"id": n}} for n in platform_ids],
        "genres": [{"id": n} for n in genre_ids],
    }
    return {
        "id": key,
        "name": "G",
        "rating": rating,
        "ratings_count": ratings_count,
        "released": released,
        **links,
    }


def make_listing(row_id, day, key, thumbnail_url):
    return (
        row_id,
        march_timestamp(day),
        1,
        "cats",
        key,
        {"pictureCount": 1, "pictureThumbnailUrl": thumbnail_url},
    )


TABLES = {
    "raw_games": raw(
        make_game(1, 4.5, 200, "2015-05-19", [10, 10, 20], [1, 1]),
        make_game(2, 4.5, 101, "2016-W01-1", [10], [1, 9]),
        make_game(3, 3.0, 500, "2015-W01", [10], [1]),
        make_game(4, 5.0, 100, "2015", [], [2]),
        make_game(4, 5.0, 900, "2015-01-01", [10], [1]),
    ),
    "raw_genres": raw(
        {"id": 1, "name": "Puzzle"}, {"id": 2}, {"id": 3, "name": "Unused"}
    ),
    "raw_platforms": raw(
        {"id": 10, "name": "Desk", "slug": "desk"}, {"id": 20, "name": "Pocket"}
    ),
    "zones": [(code, code.lower()) for code in "ABC"],
    "trips": [
        (n, None, None, *pair, None, None, march_timestamp(3))
        for n, pair in enumerate(["AB", "AB", "AB", "BA", "AA", "AZ"])
    ],
    "listing_records": [
        *(
            make_listing(n, 1, key, url)
            for n, (key, url) in enumerate(["ap", "bq", "cs"])
        ),
        *(
            make_listing(10 + n, 2, key, url)
            for n, (key, url) in enumerate(["aq", "cs", "dp"])
        ),
    ],
    "listing_pages": [
        (1, march_timestamp(6), 1, 1, 200, "{}"),
        (2, march_timestamp(8), 1, 1, 500, "{}"),
        (3, march_timestamp(7), 2, 1, 200, "{}"),
        (4, march_timestamp(8), 3, 1, 200, "{"),
    ],
    "care_episodes": [
        (1, "a", "X", "1/1/2013", "1/2/2013", "P"),
        (2, "a", "X", "1/2/2013", None, "Q"),
        (3, "b", "X", "1/1/2013", None, "Q"),
        (4, "a", "Y", "1/2/2013", None, "P"),
    ],
    "care_missing": [
        (1, "a", "X", "M", "1/2/2013"),
        (2, "a", "X", "M", "31/1/2013"),
        (3, "c", "X", "M", "1/2/2013"),
    ],
}

EXPECTED = {
    catalog.catalog_top_rated_games: [
        (1, "G", 4.5, 200, date(2015, 5, 19), 1),
        (2, "G", 4.5, 101, date(2016, 1, 4), 1),
        (3, "G", 3.0, 500, date(2014, 12, 29), 3),
    ],
    catalog.catalog_platform_game_counts: [
        (10, "Desk", "desk", 4, 1),
        (20, "Pocket", None, 1, 2),
    ],
    catalog.genre_rating_summary: [
        (1, "Puzzle", 3, 3, 801, 4.0, 1),
        (2, "", 1, 0, 100, None, 2),
        (3, "Unused", 0, 0, 0, None, 3),
    ],
    catalog.platform_overlap_matrix: [(10, 20, 4, 1, 25.0), (20, 10, 1, 1, 100.0)],
    catalog.platform_release_year_share: [
        (2014, 10, 1, 100),
        (2015, 10, 1, 50),
        (2015, 20, 1, 50),
        (2016, 10, 1, 100),
    ],
    flows.od_zone_balance: [
        ("A", "a", 3, 1, -2, "B", 2),
        ("B", "b", 1, 3, 2, "A", 1),
        ("C", "c", 0, 0, 0, None, 3),
    ],
    flows.od_travel_areas: [
        ("A", "A", 2, 1.0),
        ("B", "A", 2, 1.0),
        ("C", "C", 1, None),
    ],
    listings.listings_run_changes: [
        (march_timestamp(2), "a", "changed", 1),
        (march_timestamp(2), "b", "gone", 1),
        (march_timestamp(2), "d", "new", 1),
    ],
    listings.listings_relisted_groups: [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "c", 1),
        ("d", "a", 3),
    ],
    listings.listings_freshness: [
        (1, march_timestamp(6), 48.0, "stale"),
        (2, march_timestamp(7), 24.0, "fresh"),
        (3, None, None, "missing"),
    ],
    care.care_authority_measures: [
        ("X", 3, 2, 1, 1, 50.0, 2),
        ("Y", 1, 1, 0, 1, 100.0, 1),
    ],
    care.care_placement_moves: [
        ("P", "P", 0),
        ("P", "Q", 1),
        ("Q", "P", 0),
        ("Q", "Q", 0),
    ],
    care.care_missing_with_placement: [
        (1, "a", date(2013, 2, 1), 2, "Q", 0),
        (2, "a", date(2013, 1, 31), 1, "P", 30),
        (3, "c", date(2013, 2, 1), None, None, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_hand_calculated_result(spark, tmp_path, query):
    result = query(spark, write_input_tables(tmp_path, **TABLES)).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in result) == EXPECTED[query]
