"""Random-projection spill trees, built level by level over all vectors at once.

A node is split at the mean of a random projection, and vectors near the split go to both children. This
cannot divide a large cluster of near duplicates, which lies entirely within the overlap. Such a *tight* node
is split by the angle to its centroid instead. Points within half the threshold angle form a *core* in which
all pairs are linked. Points beyond 1.5 times that angle cannot link to the core, so they are left out of its
leaf. All points outside the core continue down the tree.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from math import acos, cos, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, count_if, expr, lit, when

from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import coalesce_by_row_count, stage, staged

# Number of candidate projections per split; the one with the highest variance is used.
_CHOICES = 3
# A tight node is split only if its core contains at least this fraction of its points.
_MIN_CORE_SHARE = 0.25
_ROUNDING_MARGIN = 1e-9
# Quantization steps per standard deviation. Each projection is one ASCII code, as strings are cheaper than arrays.
_STEPS = 20


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters. They affect only recall and cost, and never introduce false positives.

    The overlap extends ``spill`` times the maximum link distance on each side of a split. With the default,
    a split of uniformly distributed vectors separates 6% of the pairs exactly at the threshold, and far fewer
    of the closer pairs. Ten trees then give over 90% recall at the threshold for up to 25 levels, or 10**10
    vectors with the same label.
    """

    trees: int = 10
    leaf_size: int = 1_024
    spill: float = 0.25
    max_depth: int = 40
    seed: int = 0


def assign_leaves(
    points: DataFrame, forest: ForestConfig, threshold: float
) -> DataFrame:
    """Return one row per ``point`` and leaf ``node`` it reaches, with a flag for being in that leaf's ``core``.

    ``points`` has a unique ``point``, a ``vector``, its ``length``, and a ``root`` blocking key shared by
    points that may be linked. A leaf exceeds the leaf size only if it cannot be split. A root that needs no
    split is the same leaf in every tree and is emitted once. Requires an active scratch scope.
    """

    @arrow_udf("string")
    def project(vectors: pa.Array, norms: pa.Array) -> pa.Array:
        return _project_vectors(forest, vectors, norms)

    projections_per_tree = forest.max_depth + _CHOICES
    large_roots = SkewAwareLookup(
        points.groupBy("root").count().filter(col("count") > forest.leaf_size), "root"
    )
    members, _ = stage(
        large_roots.join(points, "left_semi", spread_by="point")
        .select("point", "root", project("vector", "length").alias("projections"))
        .selectExpr("*", f"explode(sequence(0, {forest.trees - 1})) AS tree")
        .selectExpr(
            "point",
            "xxhash64(root, tree) AS node",
            f"substr(projections, tree * {projections_per_tree} + 1, {projections_per_tree}) AS ahead",
        )
    )
    unsplit_points = large_roots.join(
        points.select("point", "root"), "left_anti", spread_by="point"
    )
    leaves = [unsplit_points.selectExpr("point", "root AS node", "false AS core")]
    while True:
        small_members, tight_members = _split_by_projections(
            members, forest, reach=_STEPS * sqrt(2 - 2 * threshold)
        )
        leaves.append(small_members.withColumn("core", lit(False)))
        if tight_members is None:
            return reduce(DataFrame.unionByName, leaves)
        leaf_members, members = _split_by_angle(tight_members, points, acos(threshold))
        leaves.append(leaf_members)


def _project_vectors(
    forest: ForestConfig, vectors: pa.Array, norms: pa.Array
) -> pa.Array:
    """Project the normalized vectors onto the Gaussian directions of all trees and levels, encoded as ASCII."""
    num_projections = forest.trees * (forest.max_depth + _CHOICES)
    dims = pc.list_value_length(vectors).to_numpy()
    projections = np.empty((len(vectors), num_projections), np.int8)
    for dim in np.unique(dims):
        mask = dims == dim
        unit_vectors = (
            vectors.filter(mask).flatten().to_numpy().reshape(-1, dim)
            / norms.to_numpy()[mask, None]
        )
        directions = np.random.default_rng([forest.seed, dim]).normal(
            0, _STEPS, (dim, num_projections)
        )
        projections[mask] = np.rint(unit_vectors @ directions + 64).clip(0, 127)
    return pa.array(map(bytes, projections), pa.string())


def _next_projection_sql(position: int | str) -> str:
    """Build the SQL for a member's unused projection at the 1-based ``position``.

    The expression is 0 once the projections are exhausted, which stops further splits.
    """
    return f"ascii(substr(ahead, {position}, 1))"


def _split_by_projections(
    members: DataFrame, forest: ForestConfig, reach: float
) -> tuple[DataFrame, DataFrame | None]:
    """Split until every node is small or tight.

    Returns the members of small nodes and the members of tight nodes (None if there are no tight nodes).
    """
    # Round so that floating-point summation order cannot change which projection is chosen.
    candidates_sql = ", ".join(
        f"struct(round(stddev_pop({_next_projection_sql(k)}), 4) AS spread, {k} AS choice, avg({_next_projection_sql(k)}) AS at)"
        for k in range(1, _CHOICES + 1)
    )
    margin = forest.spill * reach
    sides_sql = f"CASE WHEN offset < {-margin}D THEN array(0) WHEN offset > {margin}D THEN array(1) ELSE array(0, 1) END"
    small_dfs, tight_dfs = [], []
    with ExitStack() as level_stack:
        while True:
            nodes = members.groupBy("node").agg(
                count("*").alias("size"), expr(f"greatest({candidates_sql}) AS cut")
            )
            is_splittable = when(
                col("size") > forest.leaf_size, expr(f"cut.spread > {reach}D IS TRUE")
            )
            nodes, counts = stage(
                nodes.withColumn("wide", is_splittable),
                large=count("wide"),
                wide=count_if("wide"),
            )
            classified = SkewAwareLookup(nodes.filter("wide IS NOT NULL"), "node").join(
                members, "left", spread_by="point"
            )
            if counts["large"] < counts["rows"] or not counts["wide"]:
                small_dfs.append(
                    stage(classified.filter("wide IS NULL").select("point", "node"))[0]
                )
            if counts["wide"] < counts["large"]:
                tight_dfs.append(
                    stage(
                        classified.filter("NOT wide").select("point", "node", "ahead")
                    )[0]
                )
            if not counts["wide"]:
                return reduce(DataFrame.union, small_dfs), (
                    reduce(DataFrame.union, tight_dfs) if tight_dfs else None
                )
            children = (
                classified.filter("wide")
                .selectExpr(
                    "*", f"{_next_projection_sql('cut.choice')} - cut.at AS offset"
                )
                .selectExpr("*", f"explode({sides_sql}) AS side")
                .selectExpr(
                    "point", "xxhash64(node, side) AS node", "substr(ahead, 2) AS ahead"
                )
            )
            with level_stack.pop_all():
                members, metrics = level_stack.enter_context(staged(children))
            members = coalesce_by_row_count(members, metrics["rows"])


def _split_by_angle(
    tight_members: DataFrame, points: DataFrame, angle: float
) -> tuple[DataFrame, DataFrame]:
    """Split each tight node into a leaf of the members its core can link to, and a new node of non-core members."""
    members, _ = stage(
        tight_members.join(
            points.selectExpr("point", "transform(vector, x -> x / length) AS unit"),
            "point",
        )
    )
    coordinates = members.selectExpr("node", "posexplode(unit) AS (axis, x)")
    axis_sums = coordinates.groupBy("node", "axis").agg(F.sum("x").alias("x"))
    centroids = axis_sums.groupBy("node").agg(
        expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        expr("sqrt(sum(x * x)) AS norm"),
    )
    cosine_sql = "coalesce(try_divide(aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (a, b) -> a + b), norm), 0)"
    similarities, _ = stage(
        SkewAwareLookup(centroids, "node")
        .join(members, "inner", spread_by="point")
        .selectExpr("point", "node", "ahead", f"{cosine_sql} AS cosine")
        .withColumn("core", col("cosine") >= cos(angle / 2) + _ROUNDING_MARGIN)
    )
    split_flags = similarities.groupBy("node").agg(
        (avg(col("core").cast("int")) >= _MIN_CORE_SHARE).alias("divisible")
    )
    classified = SkewAwareLookup(split_flags, "node").join(
        similarities, "inner", spread_by="point"
    )
    can_link_to_core = col("cosine") >= cos(min(pi, 1.5 * angle)) - _ROUNDING_MARGIN
    leaf_members = classified.filter(can_link_to_core | ~col("divisible")).select(
        "point", "node", "core"
    )
    non_core_members, _ = stage(
        classified.filter("divisible AND NOT core").selectExpr(
            "point", "xxhash64(node, 2) AS node", "ahead"
        )
    )
    return leaf_members, non_core_members
