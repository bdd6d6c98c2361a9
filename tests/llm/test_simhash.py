"""Test SimHash fingerprints, pivot search and duplicate groups against a pure Python reference."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from terrace.llm.hamming import signed
from terrace.llm.queries import simhash_near_dedup
from terrace.llm.simhash import (
    close_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import row_multiset, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    connected_components,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_input_rows,
    table,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def expected_groups(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 2
        ),
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_sample_documents(spark, sample_dir):
    expected = expected_groups(
        read_input_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert rows(simhash_near_dedup(spark, sample_dir)) == row_multiset(
        *(
            (doc_id, f"{fingerprint:016x}", canonical_id, doc_id == canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        )
    )


def test_edge_cases_and_large_near_duplicate_group(large_spark):
    original = make_random_text("original", 1_500)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        make_random_text("long", 60_000),
        *(replace_random_words(original, n) for n in range(60)),
        *[original] * 40,
    ]
    docs = [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, original),
        (None, "all by itself"),
    ]
    expected = [
        (doc_id, signed(fingerprint), canonical_id, doc_id == canonical_id)
        for doc_id, fingerprint, canonical_id in expected_groups(docs)
    ]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id, _ in expected
                if canonical_id == expected[-2][2]
            }
        )
        > 5
    )
    assert rows(
        find_near_duplicate_groups(make_documents_df(large_spark, docs))
    ) == row_multiset(*expected)


@pytest.mark.parametrize("radius", [1, 2])
def test_splitting_oversized_cells_preserves_all_pairs(spark, radius):
    rng = Random(radius)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(300)
    }
    fingerprints |= {rng.getrandbits(64) for _ in range(100)}
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]
    fingerprints_df = table(
        spark,
        "fingerprint bigint",
        [(signed(fingerprint),) for fingerprint in fingerprints],
    )
    assert rows(
        close_fingerprints(fingerprints_df, radius, cell_size=30)
    ) == row_multiset(*map(tuple, expected))


def test_keeps_one_row_per_duplicate_group(spark):
    docs = [
        (2, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (None, "a b c"),
        (None, "d e f"),
        (5, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, docs))
    assert rows(deduped_df.select("doc_id", "text")) == row_multiset(
        (1, "A  b c"), (None, "d e f"), (4, "")
    )
    assert_conflicting_columns_unchanged(deduped_df)


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
