"""Tests for iterative, approximate and ML algorithms against NumPy references or their accuracy guarantees."""

import numpy as np
import pandas as pd
import pytest

from terrace import runtime
from terrace.operators import graphs
from terrace.operators.graphs import connected_components, page_rank
from terrace.operators.models import k_means, least_squares, score_by_categories
from terrace.plans.flows import queries as flows
from terrace.plans.flows.duckdb_sql import FLOW_CTES
from terrace.plans.flows.estimates import (
    estimate_distinct_cards,
    estimate_travel_time_quantiles,
)
from terrace.plans.listings import queries as listings
from terrace.plans.listings.duckdb_sql import STORED
from tests.building import make_single_column_df, make_df
from tests.comparison import row_multiset, rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def run_flow_sql(data_dir, select_sql):
    return run_sql(data_dir, f"WITH {FLOW_CTES} {select_sql}").to_pandas()


def expected_flow_matrix(data_dir):
    return run_flow_sql(data_dir, "SELECT * FROM cell").pivot(
        index="origin", columns="destination", values="trips"
    )


def exact_page_rank(weights, damping):
    node_count = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / node_count
    )
    return np.linalg.solve(
        np.eye(node_count) - damping * transition_matrix.T,
        np.full(node_count, (1 - damping) / node_count),
    )


def test_connected_components_handles_long_chain_star_and_isolated_nodes(either_spark):
    edges = [
        *((node + 1, node) for node in range(99)),
        *((150, node) for node in range(100, 200)),
        (200, 200),
    ]
    components_df = connected_components(
        either_spark.range(202), make_df(either_spark, "a bigint, b bigint", edges * 2)
    )
    expected = [(node, node // 100 * 100, 100) for node in range(200)]
    assert rows(components_df) == row_multiset(*expected, (200, 200, 1), (201, 201, 1))


def test_hub_scores_match_exact_page_rank(spark, data_dir):
    matrix = expected_flow_matrix(data_dir)
    scores = to_indexed_pandas(flows.od_hub_scores(spark, data_dir), "zone_code")
    assert scores.arrivals.to_dict() == matrix.sum().to_dict()
    np.testing.assert_allclose(
        scores.score, exact_page_rank(matrix.to_numpy(), 0.85), rtol=0, atol=1e-10
    )


def test_page_rank_large_graph_plan_handles_cycle_hub_and_dangling_nodes(
    large_spark, monkeypatch
):
    for module in (graphs, runtime):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 5)
    weights = np.zeros((20, 20), int)
    weights[np.arange(8), (np.arange(8) + 1) % 8] = 3
    weights[8, 7:19] = weights[9:12, 8] = 1
    edges_df = make_df(
        large_spark,
        "a bigint, b bigint, weight bigint",
        [(src, dst, weights[src, dst]) for src, dst in np.argwhere(weights)],
    )
    scores = to_indexed_pandas(page_rank(large_spark.range(20), edges_df), "id")
    np.testing.assert_allclose(
        scores.score, exact_page_rank(weights, 0.85), rtol=0, atol=1e-10
    )


def test_scoring_captures_rare_category_effect(spark):
    train_df = spark.range(20_000).selectExpr(
        "if(id < 20, 'rare', 'common') AS kind", "id < 20 OR id % 10 = 0 AS label"
    )
    scores = dict(
        score_by_categories(
            train_df.select("kind").distinct(), train_df, "label", ["kind"]
        ).collect()
    )
    assert scores["rare"] > 3 * scores["common"]


def test_matrix_balancing_matches_numpy_after_twenty_iterations(spark, data_dir):
    matrix = expected_flow_matrix(data_dir)
    endpoints = run_flow_sql(data_dir, "SELECT origin, destination FROM trips")
    is_known_zone = endpoints.isin(list(matrix.index))
    origin_totals = endpoints.origin[~is_known_zone.destination].value_counts().reindex(
        matrix.index, fill_value=0
    ) + matrix.sum(axis=1)
    destination_totals = (
        endpoints.destination[~is_known_zone.origin]
        .value_counts()
        .reindex(matrix.index, fill_value=0)
        + matrix.sum()
    )
    destination_totals = (
        destination_totals * origin_totals.sum() / destination_totals.sum()
    )
    fitted = matrix
    for _ in range(20):
        fitted = fitted.mul(origin_totals / fitted.sum(axis=1).replace(0, 1), axis=0)
        fitted = fitted.mul(destination_totals / fitted.sum().replace(0, 1), axis=1)

    balanced = to_indexed_pandas(
        flows.od_matrix_balancing(spark, data_dir), "origin", "destination"
    )
    has_trips = matrix.stack() > 0
    assert balanced.trips.to_dict() == matrix.stack()[has_trips].to_dict()
    np.testing.assert_allclose(
        balanced.balanced_trips, fitted.stack()[has_trips], rtol=1e-10
    )


def test_gravity_model_matches_numpy_least_squares(spark, data_dir):
    od_pairs = run_flow_sql(
        data_dir,
        """SELECT origin, destination, trips, sum(trips) OVER (PARTITION BY origin)::DOUBLE AS leaving,
            sum(trips) OVER (PARTITION BY destination)::DOUBLE AS arriving,
            sqrt((a.x_km - b.x_km) ** 2 + (a.y_km - b.y_km) ** 2) AS km
        FROM flow JOIN zones a ON a.zone_code = origin JOIN zones b ON b.zone_code = destination
        QUALIFY km > 0 ORDER BY ALL""",
    )
    design_matrix = np.column_stack(
        [np.ones(len(od_pairs)), np.log(od_pairs[["leaving", "arriving", "km"]])]
    )
    coefficients = np.linalg.lstsq(design_matrix, np.log(od_pairs.trips), rcond=None)[0]
    predictions = to_indexed_pandas(
        flows.od_gravity_model(spark, data_dir), "origin", "destination"
    )
    assert list(predictions.index) == list(zip(od_pairs.origin, od_pairs.destination))
    np.testing.assert_allclose(
        predictions[["trips", "km"]], od_pairs[["trips", "km"]], rtol=1e-12
    )
    np.testing.assert_allclose(
        predictions.expected_trips, np.exp(design_matrix @ coefficients), rtol=1e-9
    )
    np.testing.assert_allclose(
        predictions.distance_exponent, coefficients[-1], rtol=1e-9
    )


@pytest.mark.parametrize(
    "second", ["ln(7)", "2 * ln(id) + 0.1"], ids=["constant", "collinear"]
)
def test_least_squares_returns_none_when_rank_deficient(spark, second):
    df = spark.range(1, 500).selectExpr(
        "ln(id) AS a", f"{second} AS b", "sqrt(id) AS y"
    )
    assert least_squares(df, "y", ["a", "b"]) is None


def test_profile_clusters_converge_and_are_deterministic(spark, large_spark, data_dir):
    departures = run_flow_sql(
        data_dir, "SELECT origin, hour(timezone('UTC', started_at)) AS hour FROM trip"
    ).dropna()
    counts = pd.crosstab(departures.origin, departures.hour)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clustered = to_indexed_pandas(
        flows.zones_profile_clusters(spark, data_dir), "zone_code"
    )
    assert clustered.departures.to_dict() == counts.sum(axis=1).to_dict()
    assert list(clustered.cluster.unique()) == [1, 2, 3, 4]

    centroids = profiles.groupby(clustered.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered.distance,
        distances[range(len(profiles)), clustered.cluster - 1],
        atol=1e-12,
    )
    np.testing.assert_allclose(clustered.distance, distances.min(axis=1), atol=1e-12)
    assert clustered.equals(
        to_indexed_pandas(
            flows.zones_profile_clusters(large_spark, data_dir), "zone_code"
        )
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    clustered = k_means(
        make_single_column_df(spark, "point array<double>", [[0.0], [1 / 3], [1 / 3]]),
        "point",
        4,
    ).collect()
    assert len({row.cluster for row in clustered}) == 2
    assert max(row.distance for row in clustered) < 1e-15


def test_distinct_card_estimates_are_within_tolerance(spark, data_dir):
    exact = run_flow_sql(
        data_dir,
        """SELECT zone_code, count(scan_id) AS trips, count(DISTINCT card_id) AS cards
        FROM zones LEFT JOIN trip ON destination = zone_code GROUP BY ALL ORDER BY ALL""",
    ).set_index("zone_code")
    estimated = to_indexed_pandas(
        flows.od_distinct_cards_approx(spark, data_dir), "destination"
    )
    assert estimated.trips.to_dict() == exact.trips.to_dict()
    np.testing.assert_allclose(estimated.cards, exact.cards, rtol=0.05)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    zones_df = make_single_column_df(spark, "zone_code string", ["A", "B"])
    cardinality = 200_000

    def make_trips_df(num_partitions):
        timestamp_exprs = (
            "timestamp_seconds(0) AS started_at",
            "timestamp_seconds(id + 1) AS ended_at",
        )
        cards_df = spark.range(0, cardinality, 1, num_partitions)
        return cards_df.selectExpr(
            "'A' AS origin", "'B' AS destination", "id AS card_id", *timestamp_exprs
        )

    estimate = to_indexed_pandas(
        estimate_distinct_cards(make_trips_df(1), zones_df), "destination"
    ).cards.B
    estimate_with_duplicates = to_indexed_pandas(
        estimate_distinct_cards(make_trips_df(7).union(make_trips_df(3)), zones_df),
        "destination",
    ).cards.B
    assert estimate == estimate_with_duplicates == pytest.approx(cardinality, rel=0.05)
    quantiles = estimate_travel_time_quantiles(
        make_trips_df(7).repartition(64), zones_df
    ).first()
    assert quantiles[-2:] == pytest.approx(
        (0.5 * cardinality, 0.9 * cardinality), abs=0.01 * cardinality
    )


def test_travel_time_quantiles_are_within_rank_error_bound(spark, data_dir):
    duration_expr = "(epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds"
    trips = run_flow_sql(
        data_dir,
        f"SELECT origin, destination, {duration_expr} FROM trip WHERE ended_at > started_at",
    )
    durations = trips.groupby(["origin", "destination"]).seconds.agg(sorted)
    result = to_indexed_pandas(
        flows.od_travel_time_quantiles_approx(spark, data_dir), "origin", "destination"
    )
    assert result.trips.to_dict() == durations.map(len).to_dict()
    for sorted_durations, (count, median, p90) in zip(
        durations, result.itertuples(index=False)
    ):
        assert median <= p90
        for quantile, value in ((0.5, median), (0.9, p90)):
            ranks = [
                rank
                for rank, duration in enumerate(sorted_durations, 1)
                if duration == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_adoption_model_is_calibrated_and_generalizes_to_test_set(spark, data_dir):
    def compute_roc_auc(scores, labels):
        num_positives = labels.sum()
        return (
            scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
        ) / (num_positives * (len(labels) - num_positives))

    cats = (
        run_sql(data_dir, f"WITH {STORED} SELECT * FROM cat ORDER BY id")
        .to_pandas()
        .set_index("id")
    )
    scored = to_indexed_pandas(listings.listings_adoption_model(spark, data_dir), "id")
    assert scored.label.to_dict() == cats.isAdoptionPending.to_dict()
    expected_split = np.where(scored.index.str.endswith(("0", "5")), "test", "train")
    assert list(scored.split) == list(
        np.where(scored.label.isna(), "unlabelled", expected_split)
    )
    assert scored.probability.between(0, 1).all()
    assert scored.equals(
        to_indexed_pandas(listings.listings_adoption_model(spark, data_dir), "id")
    )

    scored["age"] = cats.ageGroup.map(repr)
    train, test = (
        scored[scored.split == split].astype({"label": bool})
        for split in ("train", "test")
    )
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.02)
    if len(test) >= 100:
        baseline_scores = test.age.map(train.groupby("age").label.mean()).fillna(
            train.label.mean()
        )
        baseline_auc = compute_roc_auc(baseline_scores, test.label)
        assert (
            compute_roc_auc(test.probability, test.label)
            >= baseline_auc - len(test) ** -0.5
        )


def test_category_scores_depend_only_on_training_data(spark):
    labelled_df = spark.range(400).selectExpr(
        "string(id % 2) AS kind", "id % 2 = 1 OR id % 10 = 0 AS label"
    )
    categories_df = make_single_column_df(
        spark, "kind string", ["0", "unseen", None, "1"]
    )

    def fit_and_score(train_df):
        return [
            row.probability
            for row in score_by_categories(
                categories_df, train_df, "label", ["kind"]
            ).collect()
        ]

    low_score, unseen_score, null_score, high_score = fit_and_score(labelled_df)
    assert low_score < 0.4 < unseen_score == null_score < 0.85 < high_score
    assert fit_and_score(labelled_df.where("label")) == [1] * 4
