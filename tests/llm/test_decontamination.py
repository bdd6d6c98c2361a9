"""Test window fingerprints and the multi-index against brute force, and detection of injected benchmark items."""

import re

import numpy as np
import pytest

from terrace.llm import decontamination
from terrace.llm.decontamination import (
    MatchConfig,
    MultiIndex,
    drop_contaminated,
    find_contamination,
    window_fingerprints,
)
from terrace.llm.queries import benchmark_decontamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_input_rows,
    table,
)

BENCHMARK_ITEMS = [
    (n, make_random_text(("item", n), n_words))
    for n, n_words in enumerate([3, 20, 21, 22, 100, 300])
]


def make_benchmark_df(spark, items):
    return table(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize("sizes", [[1, 4, 255], [256, 9_000, 20_000]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    hashes[:600] = 2**64 - 1
    prefix_sums = np.vstack(
        [
            np.zeros(64),
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).cumsum(axis=0),
        ]
    )
    for size in sizes:
        actual = np.concatenate(
            [
                chunk
                for window_size, _, chunk in window_fingerprints(hashes, sizes)
                if window_size == size
            ]
        )
        assert (
            actual.tolist()
            == np.packbits(2 * (prefix_sums[size:] - prefix_sums[:-size]) > size)
            .view(np.uint64)
            .tolist()
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 9])
def test_multi_index_matches_brute_force_hamming_search(radius):
    rng = np.random.default_rng(radius)
    entries, queries = (
        np.packbits(rng.random((500, 64)) < 0.04).view(np.uint64) for _ in range(2)
    )
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert (
        set(zip(*MultiIndex(entries, radius).search(queries)))
        == set(map(tuple, expected))
        != set()
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalised_texts(table_name, id_column):
        return {
            id_: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for id_, text in read_input_rows(sample_dir, table_name, id_column, "text")
        }

    docs = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text)
        for doc_id, text in docs.items()
    }
    actual = benchmark_decontamination(spark, sample_dir).collect()
    assert {
        row.doc_id: [match.item_id for match in row.matches] for row in actual
    } == expected
    assert (
        {row.doc_id for row in actual if row.contaminated}
        == {doc_id for doc_id in docs if expected[doc_id]}
        != set()
    )


@pytest.mark.parametrize(("size_step", "index_bytes"), [(1, 2**22), (1.125, 1_500)])
def test_exact_matches_fuzzy_matches_and_edge_cases(spark, size_step, index_bytes):
    texts = dict(BENCHMARK_ITEMS)
    reformatted = texts[2].upper().replace(" ", "!! “")
    reordered = " ".join(reversed(texts[3].split()))
    first_half = texts[1].rsplit(" ", 10)[0]
    second_half = texts[1].split(" ", 10)[-1]
    cases = [
        (texts[1], [1]),
        (f"é {make_random_text(1, 40)}: {reformatted} {make_random_text(2, 9)}", [2]),
        (f"{make_random_text(3, 50_000)} {texts[5]} {texts[0]} {texts[5]}", [0, 5]),
        (f"{make_random_text(4, 7)} {replace_random_words(texts[4], 0)}", [4]),
        (replace_random_words(texts[4], 0, 10), []),
        *(
            (text, [])
            for text in [reordered, first_half, second_half, *EDGE_CASE_TEXTS]
        ),
    ]
    docs = [(n, text) for n, (text, _) in enumerate(cases)] + [
        (0, texts[1]),
        (None, texts[3]),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[1],
            (7, None),
            (8, ""),
            (9, "?!"),
            (None, make_random_text("unseen", 9)),
        ],
    )
    actual = find_contamination(
        make_documents_df(spark, docs),
        benchmark_df,
        MatchConfig(size_step=size_step),
        index_bytes,
    ).collect()

    assert len(actual) == len(docs)
    matches = {row.doc_id: row.matches for row in actual}
    expected = {None: [3], **{n: item_ids for n, (_, item_ids) in enumerate(cases)}}
    assert {
        doc_id: [match.item_id for match in doc_matches]
        for doc_id, doc_matches in matches.items()
    } == expected
    assert cases[1][0][matches[1][0].start : matches[1][0].end] == reformatted
    assert 0.8 < matches[3][0].similarity < matches[1][0].similarity == 1


@pytest.mark.parametrize("size_step", [1, 1.125])
def test_matches_standalone_item_with_one_word_missing(spark, size_step):
    words = BENCHMARK_ITEMS[5][1].split()
    variants = [
        words[1:],
        words[:-1],
        words[:150] + words[151:],
        words[:200],
        words[:0:-1],
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, variants)))
    actual = sorted(
        find_contamination(
            docs_df,
            make_benchmark_df(spark, BENCHMARK_ITEMS),
            MatchConfig(size_step=size_step),
        ).collect()
    )
    assert [[match.item_id for match in row.matches] for row in actual] == [
        [5],
        [5],
        [5],
        [],
        [],
    ]


def test_match_span_accounts_for_inserted_and_deleted_words(spark):
    # Synthetic copies of a benchmark item, edited in the middle and surrounded by random text.
    words = BENCHMARK_ITEMS[5][1].split()
    replacements = [
        [],
        *(
            [words[150], *make_random_text("added", count).split()]
            for count in (1, 3, 12)
        ),
    ]
    variants = [
        " ".join(words[:150] + replacement + words[151:])
        for replacement in replacements
    ]
    texts = [
        f"{make_random_text('before', 40)} {variant} {make_random_text('after', 40)}"
        for variant in variants
    ]
    actual = sorted(
        find_contamination(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        ).collect()
    )
    assert [
        texts[row.doc_id][match.start : match.end]
        for row in actual
        for match in row.matches
    ] == variants


def test_single_line_match_requires_minimum_length(spark):
    question = make_random_text("question", 13)
    answer = make_random_text("answer", 12)
    docs_df = make_documents_df(
        spark, [(1, f"Q: {question}"), (2, f"A: {answer}"), (3, f"{question} {answer}")]
    )
    actual = sorted(
        find_contamination(
            docs_df, make_benchmark_df(spark, [(7, f"{question}\n{answer}")])
        ).collect()
    )
    assert [
        [(match.item_id, match.whole) for match in row.matches] for row in actual
    ] == [[(7, False)], [], [(7, True)]]


def test_sharded_index_does_not_collect_items_or_materialize_text(spark, monkeypatch):
    docs_df = make_documents_df(spark, [*BENCHMARK_ITEMS, (9, "clean")])
    pinned_columns = []
    original_pin = decontamination.pin
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda _: pytest.fail("the items were collected")
    )
    monkeypatch.setattr(
        decontamination,
        "pin",
        lambda df: pinned_columns.append(df.columns) or original_pin(df),
    )
    actual = sorted(
        find_contamination(
            docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS), index_bytes=500
        ).collect()
    )
    assert [[match.item_id for match in row.matches] for row in actual] == [
        *([n] for n, _ in BENCHMARK_ITEMS),
        [],
    ]
    assert pinned_columns == [["key", "matches"]]


def test_contaminated_rows_are_dropped(spark):
    filtered_df = drop_contaminated(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[1][1]), (2, None), (3, "clean")]),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]
    assert_conflicting_columns_unchanged(filtered_df)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    for items in ([], [(1, "...")]):
        assert find_contamination(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, items)
        ).collect() == [(1, False, [])]
