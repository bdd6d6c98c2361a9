"""Test the column-wise suffix sort against a naive sort, and substring deduplication against a brute-force reference."""

import os
import re
from hashlib import sha256
from math import inf
from random import Random

import numpy as np
import pytest

from terrace.llm.bwt import sort_suffixes
from terrace.llm.queries import suffix_array_dedup
from terrace.llm.substrings import remove_repeated_substrings
from tests.comparison import row_multiset, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_input_rows,
)


def expected_removals(docs, window):
    encoded_docs = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_rank_by_window = {}
    for doc_id, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + window], rank)
                < rank
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_removals(result_df):
    return row_multiset(
        *(
            (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
            for doc_id, size, spans, retained in result_df.collect()
        )
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\xff", bytes(range(256))], ids=len
)
def test_suffix_array_bwt_and_lcp_match_reference(tmp_path, alphabet, block_size):
    rng = Random(block_size)
    texts = [bytes(rng.choices(alphabet, k=rng.randint(0, 11))) for _ in range(25)]
    matrix = np.array([list(text.ljust(12, b"\0")) for text in texts], np.uint8)
    result = sort_suffixes(
        matrix, np.array(list(map(len, texts))), tmp_path.as_uri(), block_size
    )
    bwt, lcp, suffix_array = (values.tolist() for values in result)

    positions = [divmod(flat_index, 12) for flat_index in suffix_array]
    suffixes = [texts[row][column:] for row, column in positions]
    assert sorted(positions) == [
        (row, column)
        for row, text in enumerate(texts)
        for column in range(len(text) + 1)
    ]
    assert suffixes == sorted(suffixes)
    assert bwt == [texts[row][column - 1] if column else 0 for row, column in positions]
    assert lcp == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert list(tmp_path.iterdir()) == []


def test_sort_suffixes_handles_empty_input(tmp_path):
    result = sort_suffixes(
        np.zeros((0, 8), np.uint8), np.zeros(0, np.int64), tmp_path.as_uri()
    )
    assert [len(values) for values in result] == [0, 0, 0]


def test_dedup_matches_reference_on_sample_documents(spark, sample_dir):
    expected = expected_removals(
        read_input_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    assert rows(suffix_array_dedup(spark, sample_dir)) == row_multiset(
        *(
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in expected
        )
    )


@pytest.mark.parametrize("hot_count", [3, 10**6])
def test_dedup_handles_edge_cases_character_runs_and_skew(large_spark, hot_count):
    passage = make_random_text("passage", 30)
    long_text = make_random_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(n, n)} {replace_random_words(passage, n, n % 3)} {make_random_text(-n, 9)}"
            for n in range(40)
        ),
        *("x" * size for size in (49, 50, 51, 5_000)),
        *["é" * 25, "\0" * 60, "ab" * 300, make_random_text("twice", 20) * 2, long_text]
        * 2,
        *(
            "p" * 30,
            "q" * 30,
            "p" * 25 + "q" * 25,
            replace_random_words(long_text, 0, 50),
        ),
    ]
    docs = [(2**40 - 7 * n, text) for n, text in enumerate(texts)]
    docs += [(-5, make_random_text("same id", 20))] * 2 + [
        (None, passage),
        (None, make_random_text("no id", 20)),
        (None, make_random_text("no id", 20)),
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(large_spark, docs), bucket_bytes=100_000, hot_count=hot_count
    )
    assert collect_removals(result_df) == row_multiset(*expected_removals(docs, 50))


@pytest.mark.parametrize("window", [2, 9, 21])
def test_dedup_with_custom_window_on_small_alphabet(spark, window):
    rng = Random(window)
    docs = [
        (n, "".join(rng.choices("ab", [5, 1], k=rng.randint(0, 120))))
        for n in range(60)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs), window, bucket_bytes=20_000, hot_count=40
    )
    assert collect_removals(result_df) == row_multiset(*expected_removals(docs, window))


@pytest.mark.parametrize(
    "docs",
    [[], [(1, None)], [(1, make_random_text(1, 50)), (2, make_random_text(2, 50))]],
    ids=len,
)
def test_dedup_is_noop_without_duplicates(spark, docs):
    assert collect_removals(
        remove_repeated_substrings(make_documents_df(spark, docs))
    ) == row_multiset(*expected_removals(docs, 50))
