"""Near-duplicate detection for embeddings by cosine similarity, using a random projection forest.

Identical vectors are deduplicated into one point. Points are compared within the leaves of
:mod:`terrace.llm.projection_forest`, with large leaves split into tiles of bounded size. A pair is counted only in
its first shared leaf, so tasks return counts and spanning edges instead of all pairs. The core of a group of
near-duplicates is a *clique* by the triangle inequality, so its edges are counted without pairwise comparison.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    when,
)

from terrace.llm.columns import repartition_for_tasks
from terrace.llm.projection_forest import ForestConfig, assign_leaves
from terrace.operators.graphs import linked_components
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import self_contained, stage

_MEMBERS_PER_TASK = 25_000


@self_contained
def embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.93, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Find near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``vectors`` must have the columns ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label, share a leaf, and have a double-precision cosine similarity
    of at least ``threshold``. ``n_links`` is the number of other rows linked directly, ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true for the row with that id.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    A row with a null id counts towards links but is never kept. Other columns are ignored, and empty input gives
    empty output.
    """
    if not -1 < threshold <= 1:
        raise ValueError(f"the threshold lies above -1 and up to 1, not at {threshold}")
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    content_hash = f"if({is_valid}, struct(xxhash64(label, embedding) AS a, xxhash64(1, embedding, label) AS b), NULL)"
    hashed_df = vectors.selectExpr(
        "vec_id", "embedding", "label", f"{content_hash} AS content"
    )
    points, metrics = stage(_deduplicate_points(hashed_df))
    num_tasks = metrics["rows"] * forest.trees / _MEMBERS_PER_TASK
    leaves = assign_leaves(
        repartition_for_tasks(points, num_tasks, "point"), forest, threshold
    )
    edges, _ = stage(
        _find_similarity_edges(points, leaves, threshold, forest.leaf_size, num_tasks)
    )

    components = linked_components(edges.select("point", "partner")).selectExpr(
        "node AS point", "component"
    )
    linked_points, _ = stage(
        points.join(
            edges.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        .selectExpr(
            "point", "content", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        .filter("n_links > 0")
        .join(components, "point", "left")
        .withColumn("component", coalesce("component", "point"))
    )
    representatives = SkewAwareLookup(
        linked_points.groupBy("component").agg(F.min("first_id").alias("leader")),
        "component",
    )
    duplicates = representatives.join(linked_points, "inner", spread_by="point").select(
        "content", "n_links", "leader"
    )
    return (
        SkewAwareLookup(duplicates, "content")
        .join(hashed_df.select("vec_id", "content"), "left", spread_by="vec_id")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
    )


def _deduplicate_points(df: DataFrame) -> DataFrame:
    """Return one ``point`` per distinct valid (label, embedding), with its ``copies`` count and L2 norm ``length``."""
    grouped = df.filter("content IS NOT NULL").groupBy("content", "label", "embedding")
    return (
        grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .selectExpr(
            "*", "double(greatest(array_max(embedding), -array_min(embedding))) AS peak"
        )
        .selectExpr(
            "monotonically_increasing_id() AS point",
            "content",
            "first_id",
            "copies",
            "xxhash64(label, size(embedding)) AS root",
            "embedding AS vector",
            "peak * sqrt(aggregate(embedding, 0D, (sum, x) -> sum + pow(x / peak, 2))) AS length",
        )
    )


def _find_similarity_edges(
    points: DataFrame,
    leaves: DataFrame,
    threshold: float,
    tile_size: int,
    num_tasks: float,
) -> DataFrame:
    """Return rows with a ``point``, a partial count of its ``links``, and a ``partner`` in the same component."""
    memberships = leaves.groupBy("point").agg(
        collect_list("node").alias("leaves"),
        F.min(when(col("core"), col("node"))).alias("clique"),
    )
    assigned_points, _ = stage(
        points.select("point", "vector", "length", "copies").join(memberships, "point")
    )

    clique_members = assigned_points.filter("clique IS NOT NULL").select(
        "point", "clique", "copies"
    )
    cliques = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("point").alias("partner")
    )
    clique_edges = SkewAwareLookup(cliques, "clique").join(
        clique_members, "inner", spread_by="point"
    )

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(*(part.as_py() for part in key), tile, threshold)

    tiles = repartition_for_tasks(
        _assign_tiles(
            repartition_for_tasks(assigned_points, num_tasks, "point"), tile_size
        ),
        num_tasks,
        "node",
        "low",
        "high",
    )
    tile_edges = tiles.groupBy("node", "low", "high").applyInArrow(
        verify_tile, "point long, links long, partner long"
    )
    return tile_edges.unionByName(
        clique_edges.selectExpr("point", "size - copies AS links", "partner")
    )


def _assign_tiles(assigned_points: DataFrame, tile_size: int) -> DataFrame:
    """Split each leaf into blocks and replicate each point to every (``low``, ``high``) tile containing its block.

    The largest clique of an oversized leaf occupies the first blocks, which are never paired with each other.
    """
    members = assigned_points.withColumn("node", explode("leaves"))
    largest_clique = expr(
        "max(if(clique IS NULL, NULL, struct(count, clique))) AS largest"
    )
    leaf_sizes = (
        members.groupBy("node", "clique")
        .count()
        .groupBy("node")
        .agg(F.sum("count").alias("size"), largest_clique)
    )
    layouts = leaf_sizes.filter(col("size") > tile_size).selectExpr(
        "node",
        "largest.clique AS main",
        f"ceil(coalesce(largest.count, 0) / {tile_size}) AS main_blocks",
        f"ceil((size - coalesce(largest.count, 0)) / {tile_size}) AS other_blocks",
    )
    block_expr = "if(clique = main, pmod(xxhash64(point), main_blocks), main_blocks + pmod(xxhash64(point), other_blocks))"
    return (
        SkewAwareLookup(layouts, "node")
        .join(members, "left", spread_by="point")
        .fillna({"main_blocks": 0, "other_blocks": 1})
        .filter("other_blocks > 0")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*",
            "explode(sequence(if(clique = main, main_blocks, 0), main_blocks + other_blocks - 1)) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("main", "main_blocks", "other_blocks", "other")
    )


def _verify_tile_pairs(
    node: int, low_block: int, high_block: int, tile: pa.Table, threshold: float
) -> pa.Table:
    """Verify a tile's pairs by cosine similarity, excluding those already counted in a clique or an earlier leaf."""
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    unit_vectors = vectors / tile["length"].to_numpy()[:, None]
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    tile = tile.take(linked_indices)
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]

    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].fill_null(0).to_numpy()
    adjacency &= adjacency.T & ((blocks[:, None] != blocks) | (low_block == high_block))
    adjacency &= (cliques[:, None] != cliques) | tile["clique"].is_null().to_numpy()
    adjacency &= ~_share_earlier_leaf(tile["leaves"].combine_chunks(), node)

    points = tile["point"].to_numpy()
    counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "point": points,
            "links": counts,
            "partner": points[_label_components(adjacency)],
        }
    ).filter(counts > 0)


def _share_earlier_leaf(leaves: pa.Array, node: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of points that share a leaf with an id lower than ``node``."""
    point_indices = pc.list_parent_indices(leaves).to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    point_indices = point_indices[leaf_ids < node]
    leaf_ids = leaf_ids[leaf_ids < node]
    earlier_leaves, leaf_indices = np.unique(leaf_ids, return_inverse=True)
    membership = np.zeros((len(earlier_leaves), len(leaves)), bool)
    membership[leaf_indices, point_indices] = True
    group_starts = np.flatnonzero(np.diff(point_indices, prepend=-1))
    shared_bitmaps = np.bitwise_or.reduceat(
        np.packbits(membership, axis=1)[leaf_indices], group_starts
    )
    shares_leaf = np.zeros((len(leaves), len(leaves)), bool)
    shares_leaf[point_indices[group_starts]] = np.unpackbits(
        shared_bitmaps, axis=1, count=len(leaves)
    )
    return shares_leaf


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.min_scalar_type(len(adjacency)))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
