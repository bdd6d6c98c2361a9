"""Test skew-handling operators against plain Python, on data where one key holds at least a third of the rows."""

from collections import Counter
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from terrace.operators import joins, ranking, skew
from terrace.operators.intervals import join_covering_period
from terrace.operators.sampling import oversample_stratum, sample_exact
from tests.building import make_single_column_df, make_df
from tests.comparison import row_multiset, rows

_rng = Random(1)
SCORES = [
    (key, 4.0 if key % 2 else _rng.choice([None, *map(float, range(12))]))
    for key in range(600)
]


def best_first(row):
    return row[1] is None, -(row[1] or 0), row[0]


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def scores(either_spark):
    return make_df(either_spark, "key int, score double", SCORES).repartition(3)


def test_ties_share_a_rank_across_range_partitions(scores):
    sorted_scores = [score for _, score in sorted(SCORES, key=best_first)]
    expected = [(key, score, sorted_scores.index(score) + 1) for key, score in SCORES]
    assert rows(ranking.global_rank(scores, "score desc")) == row_multiset(*expected)


def test_row_numbers_have_no_gaps(scores):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(SCORES, key=best_first), 2**40)
    ]
    assert rows(
        ranking.global_row_number(scores, ["score desc", "key"], start=2**40)
    ) == row_multiset(*expected)


def test_row_numbers_restart_in_each_group(scores):
    expected = [
        (key, score, sum(s == score and k >= key for k, s in SCORES))
        for key, score in SCORES
    ]
    assert rows(
        ranking.global_row_number(scores, "key desc", partition_by="score")
    ) == row_multiset(*expected)


def test_global_rank_spreads_hot_key_across_partitions(large_spark):
    session = large_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    ranked_df = ranking.global_rank(
        session.range(20_000).withColumn("score", expr("least(id, 100)")), "score"
    )
    assert largest_partition_share(ranked_df) < 0.25


@pytest.mark.parametrize(
    ("limit", "offset"), [(10, 20), (10, 595), (None, 590), (10**6, 3), (0, 0)]
)
def test_paginate_follows_sort_order(spark, limit, offset):
    numbered_rows = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(SCORES, key=best_first), 1)
    ]
    page_df = ranking.paginate(
        make_df(spark, "key int, score double", SCORES),
        ["score desc", "key"],
        limit,
        offset,
    )
    assert rows(page_df) == row_multiset(*numbered_rows[offset:][:limit])


@pytest.mark.parametrize("k", [2, 1_001])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    top_df = ranking.top_k_per_group(
        spark.range(3_000).withColumn("odd", expr("id % 2")), "odd", "id", k
    )
    assert rows(top_df) == row_multiset(
        *[(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * k)]
    )


def test_top_k_and_rank_by_count(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", 1), ("a", None), ("b", 1), ("c", 2), ("c", 3)],
    )
    assert rows(ranking.top_k(df, "value", 3, "key desc")) == row_multiset(
        ("c", 3, 1), ("c", 2, 2), ("b", 1, 3)
    )
    assert rows(ranking.rank_by_count(df, "key", "value")) == row_multiset(
        ("c", 2, 1), ("a", 1, 2), ("b", 1, 2)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_lookup_matches_plain_join(scores, how):
    labels_df = make_df(
        scores.sparkSession,
        "score double, label string",
        [(4.0, "hot"), (2.0, "rare"), (99.0, "unused")],
    )
    joined_df = skew.SkewAwareLookup(labels_df, "score").join(
        scores, how, spread_by="key"
    )
    assert rows(joined_df) == rows(scores.join(labels_df, "score", how))


def test_lookup_is_broadcast_within_threshold_and_salted_otherwise(spark, large_spark):
    assert skew.SkewAwareLookup(spark.range(10), "id").is_small
    assert not skew.SkewAwareLookup(
        spark.range(11).withColumn("text", expr("repeat('x', 1000000)")), "id"
    ).is_small
    skewed_df = large_spark.range(5_000).selectExpr("id AS row", "least(id, 1) AS id")
    assert (
        largest_partition_share(
            skew.SkewAwareLookup(large_spark.range(2), "id").join(
                skewed_df, "left", spread_by="row"
            )
        )
        < 0.6
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    counts = [("none", 0), ("few", 10), ("many", 205)]
    repeated_df = skew.repeat_rows(
        make_df(spark, "key string, times bigint", counts), "times"
    )
    assert rows(repeated_df) == row_multiset(
        *[(key, times, i + 1) for key, times in counts for i in range(times)]
    )
    assert largest_partition_share(repeated_df) < 0.5


@pytest.mark.parametrize(
    "labels",
    [[], ["a", "", 'q"\\'], ["a", "b" * 5_000]],
    ids=["empty", "inlined", "joined"],
)
def test_pair_grid_has_every_ordered_pair(spark, labels):
    assert rows(
        joins.pair_grid(make_single_column_df(spark, "label string", labels))
    ) == row_multiset(*product(labels, labels))


@pytest.mark.parametrize("direct_periods", [0, 20, 1_000])
def test_join_covering_period_matches_brute_force(spark, direct_periods):
    rng = Random(2)

    def random_date():
        return rng.choice(
            [
                *[date(1969, 11, 1) + timedelta(rng.randrange(130))] * 30,
                date.min,
                date.max,
                None,
            ]
        )

    keys = ["hot"] * 6 + [*"abcdefgh", None]
    periods = [
        (rng.choice(keys), random_date(), random_date(), period_id)
        for period_id in range(150)
    ]
    events = [(event_id, rng.choice(keys), random_date()) for event_id in range(400)]

    def find_covering_period(key, day):
        candidates = [
            period
            for period in periods
            if key and day and period[0] == key and period[1]
        ]
        covering = [
            (start, period_id)
            for _, start, end, period_id in candidates
            if start <= day and (not end or day < end)
        ]
        return max(
            covering, key=lambda match: (match[0], -match[1]), default=(None, None)
        )

    joined_df = join_covering_period(
        make_df(spark, "event int, key string, day date", events),
        make_df(spark, "key string, began date, ended date, period int", periods),
        "key",
        at="day",
        start="began",
        end="ended",
        take=["period"],
        direct_periods=direct_periods,
    )
    assert rows(joined_df) == row_multiset(
        *[(*event, *find_covering_period(*event[1:])) for event in events]
    )


def test_sample_is_exact_and_independent_of_row_order_and_partitioning(spark):
    keys = [*range(200), *[7] * 100]
    df = make_single_column_df(spark, "key int", keys)
    sampled_rows = rows(sample_exact(df, 0.6, "key"))
    assert sampled_rows.total() == 180 and sampled_rows <= rows(df)
    assert 45 < sampled_rows[7,] < 76
    assert sampled_rows == rows(
        sample_exact(
            make_single_column_df(spark, "key int", keys[::-1]).repartition(5),
            0.6,
            "key",
        )
    )
    assert sampled_rows != rows(sample_exact(df, 0.6, "key", seed=2))


def test_oversampling_appends_only_within_the_stratum(spark):
    oversampled_rows = rows(
        oversample_stratum(spark.range(20), col("id") < 9, 0.6, "id")
    )
    assert sorted(key for key, is_added in oversampled_rows if not is_added) == list(
        range(20)
    )
    assert [key < 9 for key, is_added in oversampled_rows.elements() if is_added] == [
        True
    ] * 5


def test_running_sum_carries_across_position_blocks(either_spark):
    positions = [-(2**31), -1, 0, 5, 2**16 - 1, 2**16, 2**31 - 1]
    amounts_df = make_df(
        either_spark,
        "key string, at int, n bigint",
        [(key, pos, 3) for key in "ab" for pos in positions],
    )
    totals_df = ranking.exclusive_running_sum(amounts_df, "key", "at", "n").select(
        "key", "at", "before"
    )
    assert rows(totals_df) == row_multiset(
        *((key, pos, 3 * i) for key in "ab" for i, pos in enumerate(positions))
    )
