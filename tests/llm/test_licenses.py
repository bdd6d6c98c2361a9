"""Test phrase matching against reference SQL, and the filtered join against brute-force block-template comparison."""

from random import Random

import pytest

from terrace.llm.duckdb_sql import NAMED_LICENSES_SQL
from terrace.llm.license_notices import TEMPLATES
from terrace.llm.licenses import scan_licenses
from terrace.llm.queries import license_scans
from tests.comparison import assert_tables_equal
from tests.llm.sql import run_sql_on_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_random_text


def test_sample_documents(spark, sample_dir):
    scanned_df = license_scans(spark, sample_dir)
    assert_tables_equal(
        scanned_df.drop("labels", "score"),
        run_sql_on_table(sample_dir, "documents", NAMED_LICENSES_SQL),
    )
    actual = scanned_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all((row.score >= 0.9) == bool(row.labels) for row in actual)
    assert any(row.labels == "cc-by-nc" for row in actual)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filtering_has_no_false_negatives(large_spark, threshold):
    rng = Random(threshold)
    vocabulary = make_random_text("vocabulary", 25).split()

    def sample_words(max_words):
        return rng.choices(
            vocabulary, [1 / rank for rank in range(1, 26)], k=rng.randint(3, max_words)
        )

    template_words = {f"t{n}": sample_words(14) for n in range(12)}
    docs = [[sample_words(30) for _ in range(3)] for _ in range(100)]
    expected = {
        (doc_id, block_index, label, containment)
        for doc_id, blocks in enumerate(docs)
        for block_index, block in enumerate(blocks)
        for label, words in template_words.items()
        if (containment := len(set(words) & set(block)) / len(set(words))) >= threshold
    }
    texts = ["\n\n".join(" other ".join(block) for block in blocks) for blocks in docs]
    templates = {label: [" ".join(words)] for label, words in template_words.items()}
    actual = scan_licenses(
        make_documents_df(large_spark, enumerate(texts)), templates, {}, threshold
    ).collect()
    assert (
        sorted((row.doc_id, *notice) for row in actual for notice in row.notices)
        == sorted(expected)
        != []
    )


def test_line_wrapped_notices_and_edge_cases(spark):
    wrapped_notice = (
        TEMPLATES["bsd"][0].replace(", ", ",\n * ").replace("permitted", "allowed")
    )
    cases = [
        (f"Intro.\n{wrapped_notice}", [], [(1, "bsd")]),
        (
            "MIT\nlicense_mit-LICENSE; general public licensé",
            [(0, "mit"), (2, "mit")],
            [],
        ),
        ("Released under the terms below.\nKommt mit.\nNo license.", [], []),
        (
            f"{make_random_text('long', 60_000)} Apache License",
            [(60_000, "apache")],
            [],
        ),
        *((text, [], []) for text in EDGE_CASE_TEXTS),
    ]
    scanned_rows = scan_licenses(
        make_documents_df(spark, [(None, text) for text, _, _ in cases] * 2)
    ).collect()
    actual = [
        (list(map(tuple, row.phrases)), [notice[:2] for notice in row.notices])
        for row in scanned_rows
    ]
    assert sorted(actual) == sorted([case[1:] for case in cases] * 2)


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
