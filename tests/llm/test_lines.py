"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
import regex
import xxhash

from terrace.llm import lines as line_dedup_steps
from terrace.llm.columns import document_key
from terrace.llm.hamming import signed
from terrace.llm.lines import dedupe_lines, drop_repeated_lines, line_fingerprints
from terrace.llm.queries import line_dedup
from terrace.runtime import scratch_scope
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


def tokenize(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def reference_simhash(words):
    hashes = [
        f"{xxhash.xxh64_intdigest(word.encode(), 42):064b}" for word in set(words)
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)), 2
    )


def is_similar(a, b, percent):
    distances = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        previous_row, distances = distances, [i]
        for j, word_b in enumerate(b):
            distances.append(
                min(
                    distances[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (word_a != word_b),
                )
            )
    return 100 * distances[-1] <= (100 - percent) * max(len(a), len(b))


def find_similar_line_pairs(distinct_lines, percent):
    """Yield all similar pairs. Each unshared word costs an edit, so an overlap filter prunes most pairs early."""
    inverted_index, sizes = defaultdict(list), np.array(
        [len(words) for words in distinct_lines]
    )
    bags = [
        [(word, n) for word, count in Counter(words).items() for n in range(count)]
        for words in distinct_lines
    ]
    for line_id, words in enumerate(bags):
        for word in words:
            inverted_index[word].append(line_id)
    inverted_index = {
        word: np.array(line_ids) for word, line_ids in inverted_index.items()
    }
    for a, words in enumerate(bags):
        overlap = np.bincount(np.concatenate([inverted_index[word] for word in words]))[
            :a
        ]
        for b in np.flatnonzero(
            100 * overlap >= percent * np.maximum(sizes[:a], sizes[a])
        ):
            if is_similar(distinct_lines[a], distinct_lines[b], percent):
                yield distinct_lines[a], distinct_lines[b]


def expected_texts(docs, percent=80):
    sorted_docs = sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0]))
    distinct_lines = {
        tokenize(line) for _, text in docs for line in (text or "").split("\n")
    } - {()}
    edges = list(find_similar_line_pairs(list(distinct_lines), percent))
    assert edges
    groups = connected_components(distinct_lines, edges)
    seen = set()
    results = {}
    for doc_id, text in sorted_docs:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            if tokenize(line) not in seen:
                retained_lines.append(line)
                seen |= groups.get(tokenize(line), set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return row_multiset(*(results[doc] for doc in docs))


def test_sample_documents(spark, sample_dir):
    assert rows(line_dedup(spark, sample_dir)) == expected_texts(
        read_input_rows(sample_dir, "documents", "doc_id", "text")
    )


def test_edge_cases_near_duplicates_and_permuted_words(large_spark):
    line = make_random_text("line", 60)
    rng = Random(0)
    permutations = [" ".join(rng.sample(line.split(), 60)) for _ in range(3)]
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text("long", 70_000),
        "Home | About\n---\n\nhome, about!\r\n---\nown line",
        *(
            f"{make_random_text(n, 5)}\n{replace_random_words(line, n)}\nAll rights reserved."
            for n in range(120)
        ),
        *(
            replace_random_words(permutation, n, n % 2)
            for permutation in permutations
            for n in range(12)
        ),
        *(f"{permutation} {permutation.split()[0]}" for permutation in permutations),
    ]
    docs = [*enumerate(texts), (9, texts[9]), (None, f"{line}\nwithout an id")]
    assert rows(dedupe_lines(make_documents_df(large_spark, docs))) == expected_texts(
        docs
    )


@pytest.mark.parametrize("percent", [80, 60])
def test_matches_all_pairs_meeting_similarity_threshold(spark, percent):
    # Synthetic lines, each with a variant at or just beyond the maximum edit distance.
    rng, texts = Random(0), []
    for n in range(400):
        words = make_random_text(n, 1 + n % 67).split()
        variant = words.copy()
        n_edits = min(len(words), len(words) * (100 - percent) // 100 + n % 2)
        edit_types = rng.sample(["change", "add", "drop"], rng.randint(1, 3))
        for edit_index in reversed(range(n_edits)):
            position = (2 * edit_index + 1) * len(words) // (2 * n_edits)
            edit_type = rng.choice(edit_types)
            variant[position : position + (edit_type != "add")] = (
                [] if edit_type == "drop" else [f"replacement{n}x{edit_index}"]
            )
        texts += [" ".join(words), " ".join(variant)]
    docs = list(enumerate(texts))
    assert rows(
        dedupe_lines(make_documents_df(spark, docs), min_similarity=percent / 100)
    ) == expected_texts(docs, percent)


def test_identical_word_sets_avoid_all_pairs_comparison(either_spark, monkeypatch):
    rng, texts = Random(0), []
    for size in (5, 11, 20):
        words = make_random_text(size, size).split()
        for _ in range(20 if size == 5 else 80):
            variant = rng.sample(words, size)
            texts.append(" ".join(variant))
            for _ in range(rng.randint(1, size // 4 + 1)):
                variant.insert(rng.randint(0, len(variant)), rng.choice(words))
            texts.append(" ".join(variant))
    # Add a cluster of near-duplicates, none of which is the first line with its fingerprint.
    texts += [
        " ".join([*words[: n % 20], words[n // 20], *words[n % 20 :]])
        for n in range(200)
    ]
    docs = list(enumerate(texts))
    candidate_counts = []
    original_similar = line_dedup_steps._similar

    def spy_similar(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup_steps, "_similar", spy_similar)
    assert rows(dedupe_lines(make_documents_df(either_spark, docs))) == expected_texts(
        docs
    )
    assert sum(candidate_counts) < 10 * len(docs)


def test_near_misses_and_shared_passages_avoid_all_pairs_comparison(spark, monkeypatch):
    # Synthetic near-duplicates, near misses one edit over the limit, and lines that are two-thirds a shared passage.
    words = make_random_text("line", 20).split()
    passage = make_random_text("passage", 20)
    texts = [
        " ".join(words),
        *(replace_random_words(" ".join(words), n, 2) for n in range(150)),
    ]
    near_misses = [
        " ".join(
            [*words[: n % 15], make_random_text(("stray", n), 5), *words[n % 15 + 5 :]]
        )
        for n in range(60)
    ]
    texts += [
        *near_misses,
        *(f"{make_random_text(('own', n), 10)} {passage}" for n in range(100)),
    ]
    # Each of these lines is the only link between a near miss and the duplicate cluster.
    texts += [
        " ".join([*words[: n + 2], near_misses[n].split()[n + 2], *words[n + 3 :]])
        for n in range(10)
    ]
    docs = list(enumerate(texts))
    candidate_counts = []
    original_similar = line_dedup_steps._similar

    def spy_similar(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup_steps, "_similar", spy_similar)
    assert rows(dedupe_lines(make_documents_df(spark, docs))) == expected_texts(docs)
    assert sum(candidate_counts) < 5 * len(docs)


def test_increasing_phrase_repetition_avoids_all_pairs_comparison(spark, monkeypatch):
    # Each synthetic line matches those of similar length, so they form a single connected component.
    docs = [(n, f"own{n} " + "buy now " * (10 + n // 10)) for n in range(500)]
    candidate_counts = []
    original_similar = line_dedup_steps._similar

    def spy_similar(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup_steps, "_similar", spy_similar)
    assert rows(dedupe_lines(make_documents_df(spark, docs))) == row_multiset(
        (*docs[0], 1, 0), *((n, "", 1, 1) for n in range(1, 500))
    )
    assert sum(candidate_counts) < 5 * len(docs)


def test_rarest_word_selection_emits_few_rows_for_repeated_words(either_spark):
    lines = [
        (n, 0, 1 + repeats, [100 + n, *[7] * repeats])
        for n, repeats in enumerate((900, 1000, 4100, 5000))
    ]
    lines = table(
        either_spark, "line bigint, crowd bigint, size int, codes array<int>", lines
    )
    with scratch_scope():
        words = line_dedup_steps._select_rarest_words(lines, 0.8).collect()
    ngrams = [{word.gram for word in words if word.line == n} for n in range(4)]
    assert ngrams[0] & ngrams[1] and ngrams[2] & ngrams[3]
    assert len(words) < 20


def test_shuffle_files_are_cleaned_up_before_pairing_lines(spark, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_ids():
        files = (
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*.data")
        )
        return {file.name.split("_")[1] for file in files}

    initial_shuffle_ids = get_shuffle_ids()
    retained_shuffle_ids = []
    original_grouped = line_dedup_steps._grouped

    def spy_grouped(*args):
        retained_shuffle_ids.append(get_shuffle_ids() - initial_shuffle_ids)
        return original_grouped(*args)

    monkeypatch.setattr(line_dedup_steps, "_grouped", spy_grouped)
    dedupe_lines(
        make_documents_df(spark, [(n, make_random_text(n, 30)) for n in range(50)])
    )
    assert retained_shuffle_ids == [set()]


def test_shared_ngram_count_reuses_shuffle_exchange(large_spark, capsys):
    ngrams_df = table(
        large_spark,
        "line bigint, gram bigint",
        [(1, 7), (2, 7), (2, 7), (3, 8), (3, 8)],
    )
    counts_df = line_dedup_steps._shared_grams(ngrams_df, 2)
    assert sorted(counts_df.collect()) == [(1, 1), (2, 2)]
    counts_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_full_ngram_scans_do_not_repeat_sort(spark, monkeypatch, capsys):
    original_shared_grams = line_dedup_steps._shared_grams

    def spy_shared_grams(ngrams_df, tasks):
        ngrams_df.select("line", "gram").explain()
        return original_shared_grams(ngrams_df, tasks)

    monkeypatch.setattr(line_dedup_steps, "_shared_grams", spy_shared_grams)
    docs = list(
        enumerate(
            [
                make_random_text(0, 30),
                replace_random_words(make_random_text(0, 30), 0, 6),
                make_random_text(1, 30),
            ]
        )
    )
    assert rows(dedupe_lines(make_documents_df(spark, docs))) == expected_texts(docs)
    plans = capsys.readouterr().out
    assert (
        "Generate" in plans
        and "sort_array" not in plans
        and "lambdafunction" not in plans
    )


def test_rarest_ngram_selection_avoids_interpreted_lambdas(large_spark, capsys):
    lines = [
        (1, 5, [11, 12, 13, 14, 15]),
        (2, 5, [11, 12, 23, 14, 15]),
        (3, 5, [31, 32, 33, 34, 35]),
    ]
    ngrams_df = line_dedup_steps._select_rarest_ngrams(
        table(large_spark, "line bigint, size int, codes array<int>", lines), 0.8
    )
    first, second = sorted(ngrams_df.collect())
    assert (
        (first.line, second.line) == (1, 2)
        and first[1:] == second[1:]
        and first.rest == 4
    )
    ngrams_df.explain("extended")
    assert "lambdafunction" not in capsys.readouterr().out


def test_representative_selection_avoids_sort_aggregate(large_spark, capsys):
    schema = "line bigint, group bigint, gram bigint, rest int, size int, first int, last int, width int"
    ngrams_df = table(
        large_spark,
        schema,
        [
            (n, 10 * n, 7, remaining, 20, 3, 3, 2)
            for n, remaining in ((1, 18), (2, 21), (3, 19))
        ],
    )
    pairs_df = line_dedup_steps._pair_with_representatives(ngrams_df, 0.8).select(
        "a", "group_a", "b", "group_b"
    )
    assert sorted(pairs_df.collect()) == [(2, 20, 1, 10), (2, 20, 3, 30)]
    pairs_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_fingerprints_at_lane_overflow_boundary(spark):
    lines = {size: [f"w{n}" for n in range(size)] for size in (1, 2, 32_767, 32_768)}
    docs_df = make_documents_df(
        spark, [(size, " ".join(words)) for size, words in lines.items()]
    )
    actual_df = line_fingerprints(
        docs_df.select(document_key().alias("key"), "text")
    ).select("place.key.doc_id", "fingerprint")
    assert dict(actual_df.collect()) == {
        size: signed(reference_simhash(words)) for size, words in lines.items()
    }


def test_removes_near_duplicate_of_very_long_line(spark):
    line = make_random_text("long", 150_000)
    actual_df = dedupe_lines(
        make_documents_df(
            spark, [(1, line), (2, f"inserted {replace_random_words(line, 0, 5)}")]
        )
    )
    assert rows(actual_df.select("doc_id", "n_removed")) == row_multiset((1, 0), (2, 1))


def test_preserves_other_columns(spark):
    docs_df = make_documents_df(spark, [(2, "b\na"), (1, "a"), (3, "A."), (4, None)])
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id", "text")) == row_multiset(
        (1, "a"), (2, "b"), (3, ""), (4, None)
    )
    assert_conflicting_columns_unchanged(deduped_df)


def test_empty_input(spark):
    assert dedupe_lines(make_documents_df(spark, [])).collect() == []
