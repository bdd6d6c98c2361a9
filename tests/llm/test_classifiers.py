"""Test CRF marginals against brute-force enumeration, and both classifiers on held-out accuracy."""

import re
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm.additive_model import BoostingConfig, fit_additive_model
from terrace.llm.chain_crf import ChainCrf, TokenBatch
from terrace.llm.quality import score_quality, train_quality
from terrace.llm.queries import quality_classifier, toxicity
from terrace.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from terrace.llm.training import stratified_sample
from tests.comparison import row_multiset, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    make_random_text,
    read_input_rows,
    table,
)


def make_toxic_text(seed):
    """Generate text with synthetic toxic words, identified by the prefix "zzyx"."""
    return " ".join(
        f"{make_random_text((seed, part), 12)} zzyx{make_random_text((part, seed), 1)}"
        for part in range(3)
    )


def make_noisy_text(seed):
    """Generate low-quality text by inserting symbols between words."""
    return make_random_text(seed, 40).replace(" ", "$$$ ")


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_crf_marginals_match_brute_force(coupling):
    rng = np.random.default_rng(0)
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    crf = ChainCrf(rng.normal(size=20), -0.5, coupling)
    features = rng.integers(20, size=(3, 11))
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    adjacent_pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:] * has_previous[1:]
    weights = np.exp(
        tag_sequences @ (crf.weights[features].sum(axis=0) - 0.5)
        + coupling * adjacent_pairs.sum(axis=1)
    )
    unary_marginals, pairwise_marginals = crf.marginals(
        TokenBatch(features, has_previous)
    )
    np.testing.assert_allclose(unary_marginals, weights @ tag_sequences / weights.sum())
    np.testing.assert_allclose(
        pairwise_marginals, weights @ adjacent_pairs / weights.sum()
    )


def test_additive_model_needs_interaction_term_to_learn_xor():
    features = np.random.default_rng(0).normal(size=(4_000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def accuracy(pairs):
        model = fit_additive_model(
            features[:3_000], labels[:3_000], BoostingConfig(cycles=10, pairs=pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * pairs
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    assert accuracy(pairs=0) < 0.6 and accuracy(pairs=1) > 0.95


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [(toxicity, "toxic", 3, 1), (quality_classifier, "quality", 4, 2)],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    scored_df = query(spark, sample_dir).select(
        "doc_id", "held_out", "score", "predicted"
    )
    true_labels = dict(read_input_rows(sample_dir, "labels", "doc_id", label))
    actual = scored_df.collect()
    assert len(actual) == len(read_input_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    for class_label, min_recall in ((0, 0.95), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == class_label
                    for row in actual
                    if row.held_out and true_labels.get(row.doc_id) == class_label
                ]
            )
            >= min_recall
        )

    flipped_labels = [
        (row.doc_id, true_labels[row.doc_id] ^ row.held_out)
        for row in actual
        if row.doc_id in true_labels
    ]
    table(spark, f"doc_id bigint, {label} int", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert rows(query(spark, str(tmp_path)).select(scored_df.columns)) == row_multiset(
        *map(tuple, actual)
    )


def test_toxicity_trained_on_document_labels_locates_unseen_toxic_words(spark):
    docs = [
        (n, make_toxic_text(n) if n % 4 == 0 else make_random_text(n, 40))
        for n in range(200)
    ] + [(200, None), (201, "")]
    labels_df = table(
        spark,
        "doc_id bigint, toxic int",
        [(n, int(n % 4 == 0)) for n, _ in docs] + [(None, 1), (1, None)],
    )
    model = train_toxicity(make_documents_df(spark, docs), labels_df)

    texts = [
        f"É {make_toxic_text('new')}",
        f"{make_random_text('long', 60_000)} {make_toxic_text('buried')}",
        make_random_text("clean", 60_000),
        *EDGE_CASE_TEXTS,
    ]
    unseen_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "one")]
    )
    actual = {row.doc_id: row for row in score_toxicity(unseen_df, model).collect()}
    for doc_id, text in enumerate(texts):
        toxic_words = [word for word in (text or "").split() if word.startswith("zzyx")]
        assert [
            text[span.start : span.end] for span in actual[doc_id].spans
        ] == toxic_words
    assert (
        actual[0].score >= 0.7
        and actual[1].score > 0.5 > actual[2].score
        and actual[3].score == actual[4].score == 0
    )
    filtered_df = drop_toxic(unseen_df, model, threshold=0.5)
    assert rows(filtered_df.select("doc_id")) == row_multiset(
        (None,), *((n,) for n in range(2, len(texts)))
    )
    assert_conflicting_columns_unchanged(filtered_df)


def test_toxicity_trained_on_span_labels_merges_phrase_into_one_span(spark):
    phrase = "soggy turnip face"  # Synthetic toxic phrase.
    docs = [
        (
            n,
            f"{make_random_text(n, 9)} {phrase if n % 2 else 'turnip'} {make_random_text(-n, 9)}",
        )
        for n in range(60)
    ]
    annotations = [
        (
            n,
            n % 2,
            [{"start": text.find(phrase), "end": text.find(phrase) + len(phrase)}]
            * (n % 2),
        )
        for n, text in docs
    ]
    labels_df = table(
        spark,
        "doc_id bigint, toxic int, marks array<struct<start: int, end: int>>",
        annotations,
    )
    model = train_toxicity(make_documents_df(spark, docs), labels_df, spans="marks")
    actual = sorted(
        score_toxicity(
            make_documents_df(spark, [(1, f"You {phrase}!"), (2, "a fine turnip")]),
            model,
        ).collect()
    )
    assert model.tagger.coupling > 0
    assert [[span[:2] for span in row.spans] for row in actual] == [[(4, 21)], []]


def test_repeated_ambiguous_word_scores_lower_than_toxic_words():
    # In this synthetic data, "zzyx" is always toxic and "turnip" is toxic only when it co-occurs with "zzyx".
    def make_text(seed, n_toxic, n_ambiguous):
        words = (
            ["zzyx"] * n_toxic
            + ["turnip"] * n_ambiguous
            + ["and"] * (12 - n_toxic - n_ambiguous)
        )
        return " ".join(
            f"{make_random_text((seed, position), 4)} the {word}"
            for position, word in enumerate(words)
        )

    texts = [
        (
            make_text(n, 1 + n % 3, n % 7)
            if n % 2
            else make_text(n, 0, n % 5 * (n % 8 == 0))
        )
        for n in range(600)
    ]
    spans = [
        [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer("zzyx|turnip", text)
            if "zzyx" in text
        ]
        for text in texts
    ]
    model = fit_toxicity(
        pa.table({"text": texts, "label": [n % 2 for n in range(600)], "spans": spans})
    )
    benign_score, toxic_score = (
        model.assess_batch(pa.array([make_text("a", 0, 9), make_text("b", 2, 0)]))
        .field("score")
        .to_pylist()
    )
    assert benign_score < 0.7 <= toxic_score


def test_quality_scoring_handles_edge_cases(spark):
    docs = [
        (n, make_random_text(n, 40) if n % 3 else make_noisy_text(n)) for n in range(90)
    ] + [(90, None), (93, "")]
    model = train_quality(
        make_documents_df(spark, docs),
        table(
            spark, "doc_id bigint, quality int", [(n, min(1, n % 3)) for n, _ in docs]
        ),
    )
    texts = [make_random_text("long", 60_000), make_noisy_text("new"), *EDGE_CASE_TEXTS]
    actual = score_quality(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, "one")]),
        model,
    ).collect()
    scores = dict(actual)
    assert len(actual) == len(texts) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[0] > 0.7 > 0.3 > scores[1] and scores[2] == scores[3] == scores[4] == 0
    )
    assert model.influence()["symbols",] > model.influence()["digits",] == 0


def test_stratified_sample_caps_class_size_and_deduplicates_ids(spark):
    docs_df = make_documents_df(spark, [(n, "text") for n in range(50)] * 3)
    labels_df = table(
        spark,
        "doc_id bigint, y int",
        [(n, int(n < 3)) for n in range(500)] * 2 + [(7, 5), (8, None)],
    )
    sample = stratified_sample(docs_df, labels_df, "y", rows_per_class=10).collect()
    assert sorted(row.label for row in sample) == [0] * 10 + [1] * 3
    assert len({row.doc_id for row in sample}) == 13


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, score_toxicity), (train_quality, score_quality)],
)
def test_empty_labels_and_empty_input(spark, train, score):
    docs_df = make_documents_df(spark, [(1, "some text")])
    model = train(docs_df, table(spark, "doc_id bigint, y int", []), "y")
    assert score(docs_df, model).first().score == 0.5
    assert score(make_documents_df(spark, []), model).collect() == []
