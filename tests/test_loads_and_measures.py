import pytest

from terrace.errors import DataQualityError
from terrace.operators import joins, loads, matrices, measures
from tests.building import make_single_column_df, make_df, march_timestamp
from tests.comparison import row_multiset, rows


def test_dedupe_first_keeps_entire_row_and_groups_null_keys(spark):
    records = [("a", 2, "full"), ("a", 1, None), (None, 4, "y"), (None, 3, "x")]
    df = make_df(spark, "key string, n int, name string", records)
    assert rows(loads.dedupe_first(df, "key", "n")) == row_multiset(
        ("a", 1, None), (None, 3, "x")
    )


def test_appends_only_new_keys_and_preserves_duplicates(either_spark):
    target_df = make_single_column_df(either_spark, "key int", [1, 1, 9])
    batch_df = make_single_column_df(either_spark, "key int", [1, 2, 2, None])
    assert rows(loads.append_new_keys(target_df, batch_df, "key")) == row_multiset(
        (2,), (2,)
    )


def test_append_assigns_each_key_to_its_first_run_across_batches(either_spark):
    target_df = make_df(either_spark, "key int, run int", [(1, None), (2, 5), (3, 6)])
    batch_df = make_df(
        either_spark,
        "key int, run int",
        [(1, 5), (2, 5), (2, 6), (3, 5), (4, 6), (4, 5), (4, 5)],
    )
    assert rows(
        loads.append_new_keys(target_df, batch_df, "key", run="run")
    ) == row_multiset((2, 5), (4, 5), (4, 5))


def test_surrogate_keys_increment_from_max_id(spark):
    assert loads.next_surrogate_key(spark.range(0)) == 1
    next_id = loads.next_surrogate_key(
        make_single_column_df(spark, "id bigint", [3, 2**35])
    )
    keyed_df = loads.assign_surrogate_keys(
        make_single_column_df(spark, "key string", ["b", "a"]), "key", next_id
    )
    assert rows(keyed_df) == row_multiset(("a", 2**35 + 1), ("b", 2**35 + 2))


def test_upsert_applies_nulls_and_keeps_ids(spark):
    schema = "id int, key string, rating double"
    target_df = make_df(
        spark, f"{schema}, note string", [(1, "a", 4.0, "kept"), (2, "b", 3.0, None)]
    )
    source_df = make_df(spark, schema, [(99, "a", None), (3, "c", 5.0)])
    expected = row_multiset(
        (1, "a", None, "kept"), (2, "b", 3.0, None), (3, "c", 5.0, None)
    )
    assert rows(loads.upsert(target_df, source_df, "key", ["rating"])) == expected


def test_replace_by_key_overwrites_entire_rows_and_is_idempotent(spark):
    target_df = make_df(
        spark, "id string, name string", [("a", "old"), ("b", "stays"), (None, "old")]
    )
    source_df = make_df(spark, "id string, age int", [("a", 3), (None, 4)])
    replaced_df = loads.replace_by_key(target_df, source_df, "id")
    assert rows(replaced_df) == row_multiset(
        ("a", None, 3), ("b", "stays", None), (None, None, 4)
    )
    assert rows(loads.replace_by_key(replaced_df, source_df, "id")) == rows(replaced_df)
    with pytest.raises(DataQualityError, match="no column id"):
        loads.replace_by_key(target_df, source_df.drop("id"), "id")


def test_audit_counts_reconcile(spark):
    batch_df = make_df(
        spark,
        "key int, run_at int",
        [(1, 1), (2, 1), (2, 1), (None, 1), (2, 2), (3, 2)],
    )
    audit_df = loads.audit_load(
        make_single_column_df(spark, "key int", [1, 1, None]), batch_df, "key"
    )
    assert rows(audit_df) == row_multiset(
        (1, 4, 1, 2, 1, 1, 1, 1), (2, 2, 0, 1, 1, 1, 1, 0)
    )


def test_freshness_threshold_is_inclusive(spark):
    feed_timestamps = [
        ("a", march_timestamp(1)),
        ("a", march_timestamp(2)),
        ("b", march_timestamp(1, 23, 30)),
        ("c", None),
    ]
    freshness_df = loads.check_freshness(
        make_df(spark, "feed string, t timestamp", feed_timestamps),
        "feed",
        "t",
        march_timestamp(3),
    ).drop("latest_at")
    assert rows(freshness_df) == row_multiset(
        ("a", 24.0, "fresh"), ("b", 24.5, "stale"), ("c", None, "missing")
    )


def test_count_children_returns_zero_for_unmatched_parents_and_drops_orphans(spark):
    children_df = make_df(spark, "parent int, child int", [(1, 5), (1, None), (3, 5)])
    counts_df = joins.count_children(
        make_single_column_df(spark, "parent int", [1, 2]),
        children_df,
        "parent",
        "child",
    )
    assert rows(counts_df) == row_multiset((1, 1), (2, 0))


def test_membership_uses_null_safe_equality(spark):
    left_df = make_single_column_df(spark, "key string", ["a", "a", "b", "c", None])
    right_df = make_single_column_df(spark, "key string", ["a", "d", None])
    assert rows(joins.flag_membership(left_df, right_df, "key")) == row_multiset(
        ("a", "Yes"), ("b", "No"), ("c", "No"), (None, "Yes")
    )
    assert rows(measures.overlap_share(left_df, right_df, "key", "m")) == row_multiset(
        ("m", "Yes", 2, 50), ("m", "No", 2, 50)
    )


def test_percentages_exclude_nulls_unless_filled(spark):
    df = make_df(
        spark,
        "v string, year int",
        [("x", 1), ("x", 2), ("x", None), ("y", 1), (None, 1)],
    )
    assert rows(measures.frequency_share(df, "v", "m")) == row_multiset(
        ("m", "x", 3, 75), ("m", "y", 1, 25)
    )
    assert rows(measures.frequency_share_filled(df, "v", "m", "y")) == row_multiset(
        ("m", "x", 3, 60), ("m", "y", 2, 40)
    )
    assert rows(measures.count_of_counts(df, "v", "m")) == row_multiset(
        ("m", 3, 1, 50), ("m", 1, 1, 50)
    )
    expected_by_year = row_multiset(
        ("m", 1, "x", 1, 50), ("m", 1, "y", 1, 50), ("m", 2, "x", 1, 100)
    )
    assert rows(measures.share_within(df, "year", "v", "m")) == expected_by_year


def test_counts_follow_specified_sort_order(spark):
    df = make_single_column_df(spark, "v string", ["c", "c", "b", "a", None])
    assert measures.value_counts(df, "v").collect() == [("c", 2), ("a", 1), ("b", 1)]
    assert measures.top_k_frequent(df, "v", 2).collect() == [("a", 1), ("c", 2)]
    assert rows(measures.ordered_category_counts(df, "v", ["z", "c"])) == row_multiset(
        ("z", 1, 0), ("c", 2, 2)
    )
    assert rows(measures.facet_values(df, ["v"])) == row_multiset(
        ("v", "a", 1), ("v", "b", 2), ("v", "c", 3)
    )


def test_kpis_handle_loosely_typed_and_empty_tables(spark):
    df = make_df(
        spark,
        "breed string, flag boolean, pictures string",
        [("a", True, "2"), ("a", None, "n/a")],
    )
    assert rows(measures.summary_kpis(df, "breed", "flag", "pictures")) == row_multiset(
        (2, 1, 1, 1)
    )
    assert rows(
        measures.summary_kpis(df.limit(0), "breed", "flag", "pictures")
    ) == row_multiset((0, 0, 0, 0))
    assert rows(measures.flag_rates(df, ["flag"])) == row_multiset(("flag", 50))
    assert rows(measures.flag_rates(df.limit(0), ["flag"])) == row_multiset()
    assert rows(
        measures.table_counts({"some": df, "none": df.limit(0)})
    ) == row_multiset(("some", 2), ("none", 0))


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1.0, 2.0, 3.0, None], [(1, 1, 2, 1), (2, 2, 3, 2)]),
        ([4.0, 4.0], [(1, 4, 4, 2), (2, 4, 4, 0)]),
        ([], [(1, 0, 2.5, 0), (2, 2.5, 5, 0)]),
    ],
)
def test_histogram_bin_edges(spark, numbers, expected):
    assert rows(
        measures.histogram(make_single_column_df(spark, "v double", numbers), "v", 2)
    ) == row_multiset(*expected)


def test_pivot_matrix_is_sorted_zero_filled_and_reversible(spark):
    cells = [
        ("a", "A", 2),
        ("a", "A", 1),
        ("a", "a", 9),
        ("a", "z", 9),
        ("z", "a", 9),
        ("a", None, 9),
    ]
    wide_df = matrices.pivot_matrix(
        make_df(spark, "r string, c string, n int", cells), "r", "c", "n", ["a", "A"]
    )
    assert (wide_df.columns, wide_df.collect()) == (
        ["r", "A", "a"],
        [("A", 0, 0), ("a", 3, 0)],
    )
    long_df = matrices.unpivot_matrix(wide_df, "r", "c", "n")
    assert rows(long_df) == row_multiset(
        ("A", "A", 0), ("A", "a", 0), ("a", "A", 3), ("a", "a", 0)
    )
