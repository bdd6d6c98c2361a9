"""Small statistical models. Rows stay in Spark; only aggregates and fitted parameters reach the driver."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, groupby

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    expr,
    get,
    lit,
    posexplode,
    sqrt,
    unwrap_udt,
    xxhash64,
    zip_with,
)

from terrace.functions.values import collection_literal
from terrace.runtime import (
    checkpoint_with_metrics,
    checkpoint_and_coalesce,
    scratch_scope,
)

Centroids = list[list[float]]

# Thresholds below which a predictor is treated as constant or collinear, respectively.
_MIN_SPREAD = 1e-10
_MIN_EIGENVALUE = 1e-11

_SQUARED_DISTANCES_SQL = """
transform(_centres, centre -> aggregate(
    zip_with({features}, centre, (x, y) -> (x - y) * (x - y)), 0D, (total, square) -> total + square))
"""


def least_squares(
    df: DataFrame, response: str, predictors: Sequence[str]
) -> tuple[float, list[float]] | None:
    """Fit ordinary least squares in one aggregation. Return (intercept, slopes), or None if the fit is not unique."""
    columns = [*predictors, response]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, moments = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*[covar_pop(columns[i], columns[j]) for i, j in pairs]),
    ).first()
    if row_count <= len(predictors):
        return None
    covariance = np.empty((len(columns), len(columns)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment

    cov_xx = covariance[:-1, :-1]
    stddev = np.sqrt(np.diag(covariance)[:-1])
    if (
        stddev.min() < _MIN_SPREAD
        or np.linalg.eigvalsh(cov_xx / np.outer(stddev, stddev)).min() < _MIN_EIGENVALUE
    ):
        return None
    slopes = np.linalg.solve(cov_xx, covariance[:-1, -1])
    return float(means[-1] - slopes @ means[:-1]), slopes.tolist()


@scratch_scope()
def score_by_categories(
    df: DataFrame,
    training: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float = 8.0,
    weights: int = 2**14,
) -> DataFrame:
    """Add the ``probability`` that ``label`` is true, using logistic regression on categorical string ``features``.

    Every category, however rare, is hashed into one of ``weights`` buckets; nulls do not affect the log-odds.
    ``penalty`` sets the L2 regularization strength, which weakens as the training set grows. Duplicate training
    rows are aggregated into instance weights first, so the solver only iterates over distinct combinations.
    """
    counts_df = training.groupBy(
        *features, col(label).cast("double").alias("_label")
    ).count()
    weighted_df, metrics = checkpoint_with_metrics(
        counts_df.sortWithinPartitions(*features, "_label"),
        total=F.sum("count"),
        true=expr("sum(_label * count)"),
    )
    total = metrics["total"] or 0
    positive_rate = metrics["true"] / total if total else 0.5
    if not total or positive_rate in (0, 1):
        return df.withColumn("probability", lit(float(positive_rate)))

    hasher = FeatureHasher(
        numFeatures=weights, inputCols=list(features), outputCol="_features"
    )
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="count",
        regParam=penalty / total,
        standardization=False,
    ).fit(hasher.transform(weighted_df))
    sparse = unwrap_udt("_features")
    coefs = collection_literal(model.coefficients.toArray().tolist(), "array<double>")
    terms = zip_with(
        sparse["indices"],
        sparse["values"],
        lambda index, value: get(coefs, index) * value,
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    # Digits beyond the solver's tolerance would only reflect task completion order, so round them off.
    return (
        hasher.transform(df)
        .withColumn("probability", F.round(1 / (1 + exp(-log_odds)), 6))
        .drop("_features")
    )


def k_means(df: DataFrame, features: str, k: int, n_init: int = 6) -> DataFrame:
    """Cluster the ``features`` array column, adding a 0-based ``cluster`` and the ``distance`` to its centroid.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer, with every row assigned
    to its nearest centroid. Up to ``n_init`` initializations share each pass over the data, and the lowest-cost
    result is used. Initial centroids are chosen by hash and sums are exact, so results are deterministic.
    """
    points = checkpoint_and_coalesce(df)
    seed_rows = (
        points.select(features)
        .distinct()
        .orderBy(xxhash64(features), features)
        .take(k * n_init)
    )
    seeds = [seed for (seed,) in seed_rows]
    k = max(1, min(k, len(seeds)))
    candidates = [
        seeds[offset : offset + k] for offset in range(0, len(seeds) - k + 1, k)
    ]

    converged: list[tuple[float, Centroids]] = []
    while candidates:
        updates = [
            (
                centroids,
                _update_centroids(clusters, k),
                sum(cluster.cost for cluster in clusters),
            )
            for centroids, clusters in zip(
                candidates, _collect_cluster_sums(points, features, candidates)
            )
        ]
        converged += [
            (cost, centroids)
            for centroids, new_centroids, cost in updates
            if new_centroids == centroids
        ]
        candidates = [
            new_centroids
            for centroids, new_centroids, _ in updates
            if new_centroids != centroids
        ]
    _, best = min(converged, default=(0, []))
    return _assign_nearest_centroid(points, features, [best]).select(
        *df.columns, "cluster", sqrt("_square").alias("distance")
    )


def _assign_nearest_centroid(
    points: DataFrame, features: str, candidates: list[Centroids]
) -> DataFrame:
    """Return one row per point and ``_candidate``, with the nearest ``cluster`` and squared distance ``_square``."""
    exploded = posexplode(
        collection_literal(candidates, "array<array<array<double>>>")
    ).alias("_candidate", "_centres")
    return points.select("*", exploded).selectExpr(
        "*",
        f"{_SQUARED_DISTANCES_SQL.format(features=features)} AS _squares",
        "array_min(_squares) AS _square",
        "int(array_position(_squares, _square)) - 1 AS cluster",
    )


def _collect_cluster_sums(
    points: DataFrame, features: str, candidates: list[Centroids]
) -> list[list[Row]]:
    """Collect one row of aggregates per non-empty cluster, grouped by candidate."""
    exact_sum = "sum(cast({} AS decimal(38, 18)))".format
    totals_sql = ", ".join(
        exact_sum(f"{features}[{dim}]") for dim in range(len(candidates[0][0]))
    )
    clusters = _assign_nearest_centroid(points, features, candidates).groupBy(
        "_candidate", "cluster"
    )
    sums_df = clusters.agg(
        expr("count(*) AS size"),
        expr(f"array({totals_sql}) AS totals"),
        expr(f"{exact_sum('_square')} AS cost"),
        expr(f"max(struct(_square, {features})) AS farthest"),
    )
    return [
        list(rows)
        for _, rows in groupby(
            sorted(sums_df.collect()), key=lambda row: row["_candidate"]
        )
    ]


def _update_centroids(clusters: list[Row], k: int) -> Centroids:
    """Recompute the centroids. If a cluster is empty, reseed it with the point farthest from its own centroid."""
    centroids = [
        [float(total / cluster.size) for total in cluster.totals]
        for cluster in clusters
    ]
    if len(centroids) < k:
        centroids.append(max(cluster.farthest for cluster in clusters)[1])
    return centroids
