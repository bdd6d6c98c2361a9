"""Connected components and centrality over edge lists."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    zip_with,
)

from terrace.functions.values import collection_literal
from terrace.operators.columns import union_all
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import (
    ROWS_PER_TASK,
    coalesce_by_row_count,
    self_contained,
    stage,
    staged,
)

# With a fixed hash seed, a star graph fully contracts in two passes. Reseeding every pass would only halve it.
_PASSES_PER_SEED = 4
_EXTRAPOLATION_MEMORY = 24
_MAX_STEPS = 2_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its ``component`` (the smallest node ID in it) and ``component_size``.

    ``nodes`` has one column of distinct numeric or string IDs. ``edges`` has two ID columns and is undirected.
    """
    node_col = nodes.columns[0]
    joined = nodes.join(
        linked_components(edges).withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined.withColumn("component", coalesce("component", node_col)).fillna(
        {"component_size": 1}
    )


@self_contained
def linked_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``node`` that has an edge to another node.

    Every pass relabels each node with the lowest-hashing node among itself and its neighbours. Each new seed
    removes a constant fraction of the nodes in expectation, so even a long chain takes a logarithmic number
    of passes over a shrinking edge list (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = edges.toDF("a", "b")
    merges = _contract_graph(edges)
    if not merges:
        return edges.limit(0).selectExpr(
            "a AS node", "a AS component", "1L AS component_size"
        )
    labelled = _resolve_component_labels(merges)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return (
        SkewAwareLookup(components, "label")
        .join(labelled, "inner", spread_by="node")
        .drop("label")
    )


@self_contained
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each node with its weighted PageRank as ``score``. The L1 error is at most ``tolerance``.

    ``nodes`` has one column of distinct IDs. ``edges`` has one row per node pair: source, target
    and positive weight. The scores of dangling nodes (no outgoing edges) are redistributed uniformly.

    Power iteration converges slowly on loosely connected clusters, and every iteration scans the edges. Each
    node therefore keeps its recent scores, and an iteration starts from the combination that minimizes the
    residual (Anderson acceleration). This only needs the residuals' inner products on the driver.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping lies from 0 to below 1, not at {damping}")
    edges = edges.toDF("node", "target", "weight")
    # Salt the edges of nodes with a high out-degree. The node's score is replicated to each salt bucket.
    outgoing = edges.groupBy("node").agg(
        F.sum("weight").alias("total"), ceil(count("*") / ROWS_PER_TASK).alias("pieces")
    )
    outgoing = SkewAwareLookup(outgoing, "node")
    links, _ = stage(
        outgoing.join(edges, "inner", spread_by="target").selectExpr(
            "node",
            "pmod(xxhash64(target), pieces) + 1 AS piece",
            "target",
            f"weight / total * {damping}D AS share",
        )
    )
    node_buckets = nodes.toDF("node").join(outgoing.table.drop("total"), "node", "left")
    state, metrics = stage(node_buckets, sending=count("pieces"))
    node_count = max(1, metrics["rows"])
    state = state.withColumns(
        {
            "results": array(lit(1 / node_count)),
            "changes": array().cast("array<double>"),
        }
    )

    inner_products = {
        f"product {lag}": expr(f"sum(changes[0] * get(changes, {lag}))")
        for lag in range(_EXTRAPOLATION_MEMORY)
    }
    totals = {
        "moved": expr("sum(abs(changes[0]))"),
        "sending": expr("sum(if(pieces IS NULL, 0, results[0]))"),
    }
    weights = np.ones(1)
    non_dangling_mass = [metrics["sending"] / node_count]
    gram = np.zeros((0, 0))
    with ExitStack() as stack:
        for _ in range(_MAX_STEPS):
            teleport = (
                1 - damping * weights @ non_dangling_mass[: len(weights)]
            ) / node_count
            with stack.pop_all():
                state, metrics = stack.enter_context(
                    staged(
                        _random_walk_step(state, links, weights, teleport),
                        **totals,
                        **inner_products,
                    )
                )
            state = coalesce_by_row_count(state, node_count)
            # An L1 residual of d puts the scores within d / (1 - damping) of the fixed point.
            if (metrics["moved"] or 0) <= tolerance * (1 - damping):
                return stage(
                    state.select(
                        col("node").alias(nodes.columns[0]), expr("results[0] AS score")
                    )
                )[0]
            gram_row = [
                metrics[name] for name in inner_products if metrics[name] is not None
            ]
            gram = np.pad(gram, (1, 0))[: len(gram_row), : len(gram_row)]
            gram[0] = gram[:, 0] = gram_row
            weights, non_dangling_mass = _solve_extrapolation_weights(gram), [
                metrics["sending"],
                *non_dangling_mass,
            ]
    raise ArithmeticError(f"the scores did not settle in {_MAX_STEPS} steps")


def _contract_graph(edges: DataFrame) -> list[SkewAwareLookup]:
    """Merge nodes until no edges remain, and return the ``node`` to ``label`` mapping of each pass."""
    merges: list[SkewAwareLookup] = []
    while True:
        edges, metrics = stage(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not metrics["rows"]:
            return merges
        merges.append(
            SkewAwareLookup(
                _label_by_min_neighbour(edges, seed=len(merges) // _PASSES_PER_SEED),
                "node",
            )
        )
        for endpoint, other in ("ab", "ba"):
            edges = (
                merges[-1]
                .join(edges, "inner", on=endpoint, spread_by=other)
                .selectExpr(f"label AS {endpoint}", other)
            )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the node with the lowest seeded hash among itself and its neighbours."""
    hashed_a, hashed_b = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS label)"
        for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_a}, {hashed_b}) AS lower"
    )
    return endpoints.groupBy("node").agg(expr("min(lower).label AS label"))


def _resolve_component_labels(merges: list[SkewAwareLookup]) -> DataFrame:
    """Resolve each non-isolated node's component ``label`` by composing the merges, last (and smallest) first."""
    resolved = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = resolved.join(
            merge.table.toDF("start", "node"), "left", spread_by="start"
        )
        resolved = SkewAwareLookup(
            joined.selectExpr("start AS node", "coalesce(label, node) AS label"), "node"
        )
    return coalesce_by_row_count(resolved.table, resolved.rows)


def _random_walk_step(
    state: DataFrame, links: DataFrame, weights: np.ndarray, teleport: float
) -> DataFrame:
    """Run one iteration from a weighted sum of past ``results``, prepending the new score and residual to the history."""
    terms = zip_with(
        "results",
        collection_literal(weights.tolist(), "array<double>"),
        lambda score, weight: score * weight,
    )
    extrapolated = state.withColumn(
        "guess", aggregate(array_compact(terms), lit(0.0), lambda acc, x: acc + x)
    )
    replicated = extrapolated.selectExpr(
        "node", "guess", "explode(sequence(1, pieces)) AS piece"
    )
    contributions = replicated.join(links.hint("merge"), ["node", "piece"])
    incoming = contributions.groupBy(col("target").alias("node")).agg(
        expr("sum(guess * share) AS received")
    )
    combined = union_all(extrapolated, incoming)
    nodes = combined.groupBy("node").agg(
        *(first(name, ignorenulls=True).alias(name) for name in combined.columns[1:])
    )
    new_score = coalesce("received", lit(0.0)) + float(teleport)
    return nodes.select(
        "node",
        "pieces",
        F.slice(array_prepend("results", new_score), 1, _EXTRAPOLATION_MEMORY).alias(
            "results"
        ),
        F.slice(
            array_prepend("changes", new_score - col("guess")), 1, _EXTRAPOLATION_MEMORY
        ).alias("changes"),
    )


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimize the norm of the combined residuals, given their Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(gram)), scale
    )
    return weights / weights.sum()
