"""Test JSON parsing and reshaping. The malformed JSON is synthetic test data."""

import json

import pandas as pd
import pytest

from terrace.errors import DataQualityError, SizeLimitError
from terrace.functions.names import normalized_name
from terrace.operators import columns, filters, records
from tests.building import make_single_column_df, make_df, march_timestamp
from tests.comparison import row_multiset, rows


def parse_and_collect(spark, json_strings, schema, **options):
    return (
        records.parse_json_records(
            make_single_column_df(spark, "j string", json_strings),
            "j",
            schema,
            **options
        )
        .drop("j")
        .collect()
    )


def test_only_a_single_valid_json_object_is_readable(spark):
    valid = ["{}", ' {"id": 1}\n', '{"id": 0, "id": 1}', '{"id": 99999999999999999999}']
    invalid = [
        '{"id": 1',
        '{"id": 1}}',
        '{"id": 1} x',
        '{"id": 1},{"id": 2}',
        '[{"id": 1}]',
        "{'id': 1}",
        "null",
        "",
        None,
    ]
    invalid += [
        '{"id": 1, "x": NaN}',
        '{"id": 1, "x": [1,]}',
        '{"id": 1, "x": "\\q"}',
        '{"id": 1}]',
        "5",
    ]
    expected = [
        (None, True),
        (1, True),
        (1, True),
        (None, True),
        *[(None, False)] * len(invalid),
    ]
    assert (
        parse_and_collect(spark, valid + invalid, "id bigint", readable="readable")
        == expected
    )


def test_truncations_and_single_character_edits_match_python_parser(spark):
    def get_integer(obj, key):
        value = obj.get(key) if isinstance(obj, dict) else None
        is_integral = (
            type(value) is int
            or key != "id"
            and type(value) is float
            and value.is_integer()
        )
        return value if is_integral else None

    def parse_with_python(text):
        try:
            record = json.loads(text)
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return False, None, None
        links = record.get("links")
        return (
            True,
            get_integer(record, "id"),
            [get_integer(link, "to") for link in links] if links is not None else None,
        )

    valid_json = '{"skip": ["a\\n", {"b": null}], "links": [{"to": 10, "x": true}, {"to": "2"}, 3], "id": -15}'
    replacements = ["", *'{}[],:"\\ 0.e']
    mutations = [
        valid_json[:i] + char + valid_json[i + skip :]
        for i in range(len(valid_json))
        for char in replacements
        for skip in (0, 1, 999)
    ]
    schema = "id bigint, links array<struct<to: bigint>>"
    parsed_df = records.parse_json_records(
        make_single_column_df(spark, "j string", mutations),
        "j",
        schema,
        readable="readable",
    )
    assert parsed_df.select("readable", "id", "links.to").collect() == list(
        map(parse_with_python, mutations)
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = json.dumps(
        {
            "rating": "4.5",
            "votes": {"n": 1},
            "tags": [1, "2", None, {"a": 3}, 4],
            "flag": 1,
            "id": 7,
        }
    )
    schema = "rating double, votes bigint, tags array<bigint>, flag boolean, id bigint"
    assert parse_and_collect(spark, [text], schema) == [
        (None, None, [1, None, None, None, 4], None, 7)
    ]


def test_renames_defaults_and_strict_text(spark):
    json_strings = ['{"id": 1, "name": 1942, "code": 5}', '{"name": null, "code": "5"}']
    options = {
        "renames": {"id": "key"},
        "defaults": {"name": "", "key": 0},
        "strict_text": ["code"],
    }
    result = parse_and_collect(
        spark, json_strings, "id bigint, name string, code string", **options
    )
    assert [(row.key, row.name, row.code) for row in result] == [
        (1, "1942", None),
        (0, "", "5"),
    ]


def test_raw_envelope_preserves_all_fields(spark):
    envelope_df = records.raw_envelope(
        make_df(spark, "id bigint, note string", [(4, None)]), "id", march_timestamp(1)
    )
    (envelope,) = envelope_df.toArrow().to_pylist()
    assert envelope == {
        "source_id": 4,
        "raw_json": '{"id":4,"note":null}',
        "ingested_at": march_timestamp(1),
    }


def test_explode_bridge_drops_duplicates_and_nulls(spark):
    parents = [
        (1, [{"id": 5}, {"id": 5}, {"id": None}, None]),
        (1, [{"id": 6}]),
        (2, None),
        (None, [{"id": 5}]),
    ]
    df = make_df(spark, "parent bigint, links array<struct<id: bigint>>", parents)
    assert rows(records.explode_bridge(df, "parent", "links", "id")) == row_multiset(
        (1, 5), (1, 6)
    )


def test_flatten_json_matches_pandas(spark):
    documents = [
        {
            "id": "a",
            "Deep One": {"b": {"c": {"d": {"e": 1}}}},
            "tags": ["x", "y"],
            "it's `odd`": True,
        },
        {"id": "b", "Deep One": "flat", "size": 1, "${env:HOME}": 1},
        {"size": 2.5, "tags": [], "never": None, 'say "why?"': {"": {"x": 1}}},
    ]
    flat_df = records.flatten_json(
        make_single_column_df(spark, "j string", map(json.dumps, documents)), "j"
    )
    expected = (
        pd.json_normalize(documents).rename(columns=normalized_name).astype(object)
    )
    assert [row.asDict() for row in flat_df.collect()] == expected.where(
        expected.notna(), None
    ).to_dict("records")


def test_flatten_json_handles_mixed_types_and_name_collisions(spark):
    df = make_df(
        spark,
        "page int, j string",
        [(1, '{"page": 9, "v": true}'), (2, '{"v": "Yes"}'), (3, "[1]"), (4, None)],
    )
    flat_df = records.flatten_json(df, "j")
    assert flat_df.columns == ["page", "page_", "v"]
    assert rows(flat_df) == row_multiset(
        (1, 9, "true"), (2, None, "Yes"), (3, None, None), (4, None, None)
    )


def test_flatten_json_raises_above_max_columns(spark):
    with pytest.raises(SizeLimitError):
        records.flatten_json(
            make_single_column_df(spark, "j string", ['{"a": 1, "b": 2}']),
            "j",
            max_columns=1,
        )


def test_nested_columns_flatten_with_normalized_names(spark):
    schema = "`Top Level` struct<ageGroup: string, inner: struct<`a.b`: array<int>>>"
    nested_df = make_single_column_df(
        spark, schema, [{"ageGroup": "Adult", "inner": {"a.b": [2, 1]}}, None]
    )
    flat_df = columns.normalize_column_names(columns.flatten_nested(nested_df))
    assert flat_df.columns == ["top_level_agegroup", "top_level_inner_a_b"]
    assert flat_df.collect() == [("Adult", [2, 1]), (None, None)]


@pytest.mark.parametrize(
    "schema", ["a struct<b: int>, a_b int", "a struct<b: int, B: int>"]
)
def test_column_name_collisions_are_rejected(spark, schema):
    with pytest.raises(DataQualityError, match="same column name"):
        columns.normalize_column_names(
            columns.flatten_nested(make_df(spark, schema, []))
        )


def test_missing_columns_log_warnings(spark, caplog):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)])
    assert columns.select_available(df, ["c", "lost", "a"]).columns == ["c", "a"]
    assert columns.select_available(df, [], drop=["b", "other"]).columns == ["a", "c"]
    assert columns.ensure_columns(df, {"a": "int", "added": "string"}).collect() == [
        (1, 2, 3, None)
    ]
    assert "lost" in caplog.text and "added" in caplog.text


def test_serialize_nested_and_union_by_name(spark):
    nested_df = make_df(
        spark, "a int, tags array<string>", [(1, ["x", None]), (1, None)]
    )
    union_df = columns.union_all(
        columns.serialize_nested(nested_df), make_df(spark, "b int, a int", [(5, 1)])
    )
    assert rows(union_df) == row_multiset(
        (1, '["x",null]', None), (1, None, None), (1, None, 5)
    )


def test_filters_reject_nulls_and_do_not_trim_whitespace(spark):
    names_df = make_df(
        spark,
        "name string, slug string",
        [(" ", ""), ("", "s"), (None, "s"), ("n", None)],
    )
    assert rows(filters.filter_complete(names_df, "name", "slug")) == row_multiset(
        (" ", "")
    )
    assert rows(
        filters.filter_facets(names_df, {"name": "All", "slug": "s"})
    ) == row_multiset(("", "s"), (None, "s"))
    assert rows(filters.filter_any_of(names_df, "name", ["n", "N"])) == row_multiset(
        ("n", None)
    )
    assert rows(filters.drop_self_loops(names_df, "name", "slug")) == row_multiset(
        (" ", ""), ("", "s")
    )
    ratings_df = make_df(
        spark,
        "score double, votes int",
        [(4.0, 100), (4.0, 101), (0.0, 500), (float("nan"), 500)],
    )
    assert rows(filters.filter_reliable(ratings_df, "score", "votes")) == row_multiset(
        (4.0, 101)
    )


def test_default_threshold_is_greater_of_floor_and_minimum_value(spark):
    low_df = make_single_column_df(spark, "r double", [3.9, 4.0, None])
    high_df = make_single_column_df(spark, "r double", [4.5, 4.7])
    assert rows(filters.filter_at_least(low_df, "r")) == row_multiset((4.0, 4.0))
    assert rows(filters.filter_at_least(high_df, "r")) == row_multiset(
        (4.5, 4.5), (4.7, 4.5)
    )
    assert rows(filters.filter_at_least(high_df, "r", 4.6)) == row_multiset((4.7, 4.6))
