"""Test mix targets against iterative budget redistribution, and sampling cutoffs against a per-source sort."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from terrace.llm.mixing import mix_documents, plan_mix
from terrace.llm.queries import source_mixing
from tests.comparison import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_random_text,
    read_input_rows,
    table,
    add_conflicting_columns,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_exact_mix(plan_df):
    plan_rows = plan_df.withColumn("lot", xxhash64(lit(0), "doc_id", "size")).collect()
    sizes = {
        row.source: sum(other.size for other in plan_rows if other.source == row.source)
        for row in plan_rows
    }
    for source, target in expected_targets(sizes).items():
        source_rows = sorted(
            (row for row in plan_rows if row.source == source),
            key=lambda row: (row.lot, -row.taken),
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        budget = int(source_rows[0].target + 0.5)
        allocations = [0] * len(source_rows)
        for index, row in list(enumerate(source_rows)) * 3:
            allocations[index] += min(budget, row.size)
            budget -= min(budget, row.size)
        assert [row.taken for row in source_rows] == allocations


def test_sample_documents(spark, sample_dir):
    plan_df = source_mixing(spark, sample_dir)
    docs = read_input_rows(sample_dir, "documents", "doc_id", "text")
    assert dict(plan_df.select("doc_id", "size").collect()) == {
        doc_id: len(text.encode().split()) for doc_id, text in docs
    }
    assert_exact_mix(plan_df)


def test_skewed_source_multiple_caps_and_edge_cases(spark, large_spark):
    sizes = [(n, "hot", n % 50) for n in range(600)] + [
        (1_000 + n, "é", 40) for n in range(35)
    ]
    sizes += [
        (2_000, "Z", 7),
        (2_001, "", 0),
        (2_002, "b", None),
        (None, None, 900),
        *[(2_003, None, 800)] * 3,
    ]
    plan_df = plan_mix(table(large_spark, SIZES_SCHEMA, sizes), (1, 2, 3))
    assert_exact_mix(plan_df)
    assert rows(plan_df) == rows(
        plan_mix(table(spark, SIZES_SCHEMA, sizes[::-1]), (1, 2, 3))
    )


@pytest.mark.parametrize(
    ("share", "taken"), [(0.5, [50, 100, 0]), (100, [250, 250, 0]), (0, [0, 0, 0])]
)
def test_accepts_weights_dataframe(spark, share, taken):
    weights_df = table(
        spark,
        "source string, weight double",
        [("a", 1.0), (None, 2.0), ("absent", 9.0)],
    )
    plan_df = plan_mix(
        table(
            spark, SIZES_SCHEMA, [(1, "a", 100), (2, None, 100), (3, "unlisted", 100)]
        ),
        weights_df,
        share,
        2.5,
    )
    assert [row.taken for row in sorted(plan_df.collect())] == taken


def test_mixed_word_counts_match_targets(spark):
    docs = [
        (n, "ab"[n % 4 == 0], text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(f" {make_random_text(n, 90)}\n" for n in range(9))]
        )
    ]
    docs.append((99, None, make_random_text("long", 50_000)))
    mixed_df = mix_documents(
        add_conflicting_columns(
            table(spark, "doc_id bigint, source string, text string", docs)
        ),
        (1, 2, 3),
    )
    texts = {doc_id: text for doc_id, _, text in docs}
    input_sizes = Counter()
    output_sizes = Counter()
    for _, source, text in docs:
        input_sizes[source] += len((text or "").encode().split())
    for row in (mixed_rows := mixed_df.collect()):
        assert texts[row.doc_id].startswith(row.text)
        output_sizes[row.source] += len(row.text.encode().split())
    assert output_sizes == {
        source: round(target)
        for source, target in expected_targets(input_sizes).items()
    }
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert_conflicting_columns_unchanged(mixed_df)


@pytest.mark.parametrize("sizes", [[], [(1, "a", 0)]], ids=len)
def test_empty_or_zero_size_input(spark, sizes):
    assert plan_mix(table(spark, SIZES_SCHEMA, sizes), (1, 2, 3)).collect() == [
        (*row, 0, 0.0, 0) for row in sizes
    ]
