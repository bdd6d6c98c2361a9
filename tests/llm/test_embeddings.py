"""Test the random projection forest against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from terrace.llm.embeddings import embedding_duplicates
from terrace.llm.projection_forest import ForestConfig, assign_leaves
from terrace.llm.queries import embedding_near_dedup
from terrace.runtime import scratch_scope
from tests.comparison import row_multiset, rows
from tests.llm.texts import (
    connected_components,
    read_input_rows,
    table,
    add_conflicting_columns,
)


def make_embeddings_df(spark, records):
    return add_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>, label int", records)
    )


def expected_duplicate_groups(records):
    ids, matrix, labels = map(np.array, zip(*records))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    groups = connected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, degree, min(groups[vec_id]), vec_id == min(groups[vec_id]))
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def test_sample_vectors(spark, sample_dir):
    records = read_input_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert rows(embedding_near_dedup(spark, sample_dir)) == row_multiset(
        *expected_duplicate_groups(records)
    )


def test_recall_at_similarity_threshold_with_deep_trees(spark):
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.standard_normal((1_000, 48, 2)))[0]
    cosines = np.where(np.arange(1_000) < 800, 0.9301, 0.9299)[:, None]
    matrix = np.vstack(
        [
            bases[..., 0],
            cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1],
        ]
    )
    records = [(n, vector, 0) for n, vector in enumerate(matrix.tolist())]
    expected = {
        vec_id: degree for vec_id, degree, *_ in expected_duplicate_groups(records)
    }
    actual = dict(
        embedding_duplicates(
            make_embeddings_df(spark, records), forest=ForestConfig(leaf_size=32)
        )
        .select("vec_id", "n_links")
        .collect()
    )
    assert all(actual[vec_id] <= expected[vec_id] for vec_id in expected)
    assert sum(actual.values()) >= 0.99 * sum(expected.values()) == 0.99 * 1_600


def test_large_clusters_of_exact_and_near_duplicates(either_spark):
    rng = np.random.default_rng(1)
    tight_centroid, loose_centroid = rng.standard_normal((2, 32))
    clusters = [
        (0, np.tile(tight_centroid, (150, 1))),
        (0, tight_centroid + 0.03 * rng.standard_normal((400, 32))),
        (0, tight_centroid + 0.3 * rng.standard_normal((15, 32))),
        (0, rng.standard_normal((10, 32))),
        (1, loose_centroid + 0.25 * rng.standard_normal((200, 32))),
        (2, tight_centroid + 0.03 * rng.standard_normal((5, 32))),
    ]
    labelled_vectors = [
        (vector, label) for label, matrix in clusters for vector in matrix.tolist()
    ]
    records = [
        (int(n), *row)
        for n, row in zip(rng.permutation(len(labelled_vectors)), labelled_vectors)
    ]
    actual_df = embedding_duplicates(
        make_embeddings_df(either_spark, records),
        forest=ForestConfig(trees=3, leaf_size=64),
    )
    assert rows(actual_df) == row_multiset(*expected_duplicate_groups(records))


def test_label_fitting_one_leaf_is_not_replicated_across_trees(either_spark):
    matrix = np.random.default_rng(2).standard_normal((65, 16))
    records = [
        (n, n // 33, vector.tolist(), float(np.linalg.norm(vector)))
        for n, vector in enumerate(matrix)
    ]
    points_df = table(
        either_spark,
        "point bigint, root bigint, vector array<double>, length double",
        records,
    )
    with scratch_scope():
        leaf_counts = dict(
            assign_leaves(points_df, ForestConfig(trees=4, leaf_size=32), 0.93)
            .groupBy("point")
            .count()
            .collect()
        )
    assert all(leaf_counts[n] >= 4 for n in range(33)) and all(
        leaf_counts[n] == 1 for n in range(33, 65)
    )


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
        (24, [-1.0, -1.0], 1),
    ]
    duplicates = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
        (None, [2.0, 1.9], 1),
    ]
    assert rows(
        embedding_duplicates(make_embeddings_df(spark, singletons + duplicates))
    ) == row_multiset(
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
        *((vec_id, 4, 30, vec_id == 30) for vec_id, *_ in duplicates),
    )


@pytest.mark.parametrize("records", [[], [(1, None, None)]], ids=len)
def test_empty_input_or_null_embedding(spark, records):
    assert embedding_duplicates(make_embeddings_df(spark, records)).collect() == [
        (1, 0, 1, True)
    ] * len(records)
