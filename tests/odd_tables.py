"""Generate small input tables with mostly edge-case values and one hot key per table.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
from datetime import timedelta
from random import Random

from tests.building import march_timestamp

_ABSENT = object()
_TEXTS = [
    None,
    "",
    " ",
    "All",
    "Ada",
    "ada",
    " Ada",
    "Zoë",
    "𝄞 clef",
    "～",
    "NULL",
    'a,"b"\\',
    "two\r\nlines\n",
    "{x}",
]
_RELEASE_DATES = [
    *(
        "2015-05-19",
        "20150519",
        "2015-W21-2",
        "2015W212",
        "2020-W53",
        "2015W01",
        "2016-02-29",
        "1582-10-10",
    ),
    *(
        "2015",
        "2015-5-9",
        " 2015-05-19",
        "2015-05-19T10:00",
        "2015-02-29",
        "2021-W53-1",
        "2015-W212",
        "",
        None,
    ),
]
_CARE_DATES = [
    *(
        "01/02/2014",
        "1/2/2014",
        "7/3/2014",
        "8/3/2014",
        "10/03/2014",
        "29/02/2012",
        "31/03/1998",
        "1/4/1998",
    ),
    *(
        "15/6/2013",
        "31/12/2013",
        "1/4/2015",
        "31/02/2013",
        "7/8/13",
        " 1/2/2014",
        "2014-02-01",
        "",
        " \t",
        None,
    ),
]
_UPDATE_TIMESTAMPS = [
    *(
        "2025-03-01T06:00:00Z",
        "2025-02-27T23:30:00.123456+05:30",
        "2025-03-09T01:00:00.5-08:00",
        None,
        "",
    ),
    *(
        "2025-02-30T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T06:00:00",
        " 2025-03-01T06:00:00Z",
        "last week",
    ),
]
_ZONES = ["HUB", "hub", "A.1", "b`2", "origin", "Ö", "", "far", "only_in", "unused"]
_FLAGS = [
    "isAdoptionPending",
    "isSpecialNeeds",
    "isCatsOk",
    "isDogsOk",
    "isKidsOk",
    "isHouseTrained",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_catalog_tables(rng),
        **_generate_listing_tables(rng),
        **_generate_flow_tables(rng),
        **_generate_care_tables(rng),
    }


class _RandomDataGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def key(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(-5, 400), *range(2**40, 2**40 + 400)], count)

    def text(self, document: dict) -> str:
        """Serialise the document as JSON, returning malformed or non-object JSON 20% of the time."""
        valid_json = json.dumps(
            document, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        invalid_payloads = [
            valid_json[:-1],
            valid_json[: len(valid_json) // 2],
            valid_json + "}",
            valid_json + valid_json,
            f"[{valid_json}]",
            "null",
            "",
            "<html>",
        ]
        return valid_json if self.random() < 0.8 else self.choice(invalid_payloads)


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def _generate_catalog_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_id(num_keys: int):
        return (
            rng.key(3, [*range(num_keys), 2**35])
            if rng.random() < 0.85
            else rng.one(_ABSENT, None, "4", 4.5, True)
        )

    def make_platform_link():
        return (
            {"platform": _drop_absent_fields(id=make_id(14))}
            if rng.random() < 0.8
            else rng.one(None, 5, {}, {"platform": 1})
        )

    def make_record(num_keys: int) -> dict:
        return _drop_absent_fields(
            id=make_id(num_keys),
            name=rng.one(*_TEXTS, _ABSENT),
            slug=rng.one("slug", "slug", "", None, _ABSENT),
            rating=rng.one(
                4.5, 4.5, 4, 4.0, 3.07, 1.1, 5, 0, "4.9", None, [5], _ABSENT
            ),
            ratings_count=rng.one(101, 101, 2**33, 500, 500, 100, "900", None, _ABSENT),
            released=rng.one(*_RELEASE_DATES, _ABSENT),
            platforms=rng.one(
                rng.some(make_platform_link, 5),
                rng.some(make_platform_link, 5),
                None,
                "pc",
                _ABSENT,
            ),
            genres=rng.some(lambda: _drop_absent_fields(id=make_id(8)), 3),
        )

    def make_raw_table(num_rows: int, num_keys: int) -> list[tuple]:
        load_times = [march_timestamp(1), march_timestamp(3), march_timestamp(20)]
        return [
            (
                row_id,
                rng.randrange(num_keys),
                rng.text(make_record(num_keys)),
                rng.choice(load_times),
            )
            for row_id in rng.ids(num_rows)
        ]

    def make_body() -> str | None:
        results = rng.some(lambda: rng.one(*[make_record(190)] * 8, None, 7), 8)
        body = rng.text(
            _drop_absent_fields(
                next=None, results=rng.one(*[results] * 8, None, {"id": 1}, _ABSENT)
            )
        )
        return None if rng.random() < 0.05 else body

    endpoints = ["games", "games", "games", "genres", "platforms", "stores"]
    return {
        "raw_games": make_raw_table(400, 130),
        "raw_genres": make_raw_table(16, 8),
        "raw_platforms": make_raw_table(30, 12),
        "catalog_pages": [
            (
                page_id,
                march_timestamp(rng.one(3, 10, 17)),
                rng.choice(endpoints),
                make_body(),
            )
            for page_id in rng.ids(90)
        ],
    }


def _generate_listing_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_id() -> str | None:
        return rng.key("7", [*map(str, range(45)), " 7", "", None, "é"])

    def make_attributes() -> dict:
        return {
            "name": rng.choice(_TEXTS),
            "ageGroup": rng.one(
                "Adult", "Adult", "Baby", "Kitten", "adult", "All", None
            ),
            "sex": rng.one("Female", "Female", "Male", "Unknown", "", None),
            "activityLevel": rng.one("High", "Low ", None),
            "breedPrimary": rng.choice(_TEXTS),
            "pictureThumbnailUrl": rng.one(f"picture-{rng.randrange(40)}", "", None),
            "pictureCount": rng.one(0, 1, 12, None),
            "updatedDate": rng.choice(_UPDATE_TIMESTAMPS),
            "descriptionText": rng.choice(_TEXTS),
            "qualities": rng.one(None, [], ["b", None, 'a "q"']),
            **{flag: rng.one(True, False, None) for flag in _FLAGS},
        }

    fixed_attributes = make_attributes()

    def make_stored_row(record_no: int) -> tuple:
        fields = rng.one(
            make_attributes(),
            make_attributes(),
            make_attributes(),
            fixed_attributes,
            {},
            None,
        )
        relationships = rng.one(
            None, {}, {"site": {"town": "Ely"}, "carers": {"data": [{"id": "1"}, None]}}
        )
        return (
            record_no,
            march_timestamp(rng.one(1, 2, 4), 6),
            rng.key(1, [2, 3, 4]),
            "cats",
            make_id(),
            fields,
            relationships,
        )

    def make_raw_record() -> dict:
        mixed_type_value = rng.one(
            1,
            2.5,
            "1",
            " 3 ",
            "-.5e1",
            "Yes",
            "true",
            "",
            "NaN",
            "Infinity",
            "1d",
            [1],
            {"n": 1},
        )
        extra_fields = rng.one(
            {},
            {"Foster Home": {"Since": {"days": 3, "none": None}}},
            {"a.b": 1, "A b": 2, "e": {}},
        )
        fields = {
            **make_attributes(),
            rng.choice([*_FLAGS, "pictureCount", "sex"]): mixed_type_value,
            **extra_fields,
        }
        return _drop_absent_fields(
            id=rng.one(*[make_id()] * 9, _ABSENT),
            attributes=rng.one(*[fields] * 8, None, 3, _ABSENT),
        )

    def make_page(page_id: int, day: int, shelter: int, page_no: int) -> tuple:
        data = rng.some(lambda: rng.one(*[make_raw_record()] * 9, None), 5)
        body = rng.text(
            _drop_absent_fields(data=rng.one(*[data] * 8, {}, _ABSENT), links={})
        )
        return (
            page_id,
            march_timestamp(day, 6),
            shelter,
            page_no,
            rng.one(*[200] * 12, 399, 400, None),
            body,
        )

    crawls = [
        (day, shelter)
        for day in (6, 7, 8)
        for shelter in range(1, 10)
        if rng.random() < 0.85
    ]
    page_keys = [
        (*crawl, page_no)
        for crawl in crawls
        for page_no in rng.sample(range(1, 9), rng.one(1, 2, 6))
    ]
    sparse_records = [
        (9001, march_timestamp(5, 6), 5, "cats", "7"),
        (9002, march_timestamp(4, 6), 99, "cats", None),
    ]
    return {
        "listing_records": [*map(make_stored_row, rng.ids(200)), *sparse_records],
        "listing_pages": [
            make_page(page_id, *page_key)
            for page_id, page_key in zip(rng.ids(len(page_keys)), page_keys)
        ],
        "listing_fallback": [
            (record_no, rng.text(make_raw_record())) for record_no in rng.ids(8)
        ],
    }


def _generate_flow_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_timestamp():
        hour_start = march_timestamp(
            rng.one(3, 16, 17, 30), rng.one(0, 6, 10, 16, 19, 23)
        )
        return hour_start + timedelta(microseconds=rng.one(0, -1, 1_500_001))

    def make_scan(scan_id: int) -> tuple:
        zone_codes = [*_ZONES[:7], *_ZONES[:7], None, " HUB", "nowhere"]
        od_pair = rng.choice([*zone_codes, "far"]), rng.key(
            "HUB", [*zone_codes, "only_in"]
        )
        timestamps = (
            rng.one(*[make_timestamp()] * 9, None),
            rng.one(*[make_timestamp()] * 9, None),
            make_timestamp(),
        )
        ticket = rng.key(1, [None] * 200 + list(range(200)))
        card = rng.key(2**60 + 1, [None, *range(30)])
        return (
            scan_id,
            ticket,
            card,
            *od_pair,
            *timestamps,
            rng.choice(_TEXTS),
            rng.choice(_TEXTS),
        )

    def make_zone(code: str) -> tuple:
        district = rng.one("central", "east", "north", "west", "East", None)
        return (
            code,
            rng.choice(_TEXTS),
            district,
            rng.one(0.0, 1.5, 7.0, 20.0, 31.0, None),
            rng.one(0.0, 4.0),
        )

    scans = list(map(make_scan, rng.ids(400)))
    trips = scans + rng.sample(scans, 30) + [scans[0]] * 200
    rng.shuffle(trips)
    return {"trips": trips, "zones": list(map(make_zone, _ZONES))}


def _generate_care_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_table(num_rows: int, *column_choices: list) -> list[tuple]:
        child_ids = [*(f"c{number}" for number in range(30)), "C1", "c1 ", "", None]
        return [
            (
                row_id,
                rng.key("c1", child_ids),
                rng.one("x", "x", "y", "z", "", None),
                *map(rng.choice, column_choices),
            )
            for row_id in rng.ids(num_rows)
        ]

    ethnicity_codes = [
        "WBRI",
        "MOTH",
        "AIND",
        "BOTH",
        "CHNE",
        "OOTH",
        "REFU",
        "NOBT",
        "refu",
        "WBRI ",
        "",
        None,
    ]
    return {
        "care_header": make_table(
            70,
            ["1", "2", None],
            _CARE_DATES,
            ethnicity_codes,
            ["Yes", "No", "no", "", None],
            _CARE_DATES,
        ),
        "care_episodes": make_table(
            200,
            _CARE_DATES,
            _CARE_DATES,
            ["U6", "u6", "K2", "K2 ", "", None],
            ["C2", None],
        ),
        "care_missing": make_table(70, ["M", "A", None], _CARE_DATES, _CARE_DATES),
    }
