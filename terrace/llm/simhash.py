"""Detect near-duplicate documents with SimHash, using pivot distance tables to prune candidate pairs.

Each distinct fingerprint gets a table of its Hamming distances to fixed random pivots. By the triangle
inequality, corresponding entries of two tables differ by at most the distance between their fingerprints, so
pairs with a larger difference can be pruned. The remaining pairs are verified by exact Hamming distance.

Pivot distances also provide the bucket keys that determine which tables are compared. When a pivot is masked
to a block of bits, a fingerprint's distance to it minus its distance to zero depends only on that block, and
so identifies the fingerprint's bucket (cell).
"""

from functools import partial
from itertools import repeat
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, to_json

from terrace.llm.batches import map_texts
from terrace.llm.columns import document_key, wrap_row_in_struct
from terrace.llm.hamming import (
    FINGERPRINT_BITS,
    self_join_buckets,
    assign_hamming_buckets,
    signed,
)
from terrace.operators.graphs import linked_components
from terrace.operators.loads import dedupe_first
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import self_contained, stage

SHINGLE_SEED = 42
_PIVOTS_PER_CELL_KEY = 16


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words get the fingerprint 0.
    """
    return map_texts(
        partial(_fingerprints, shingle_words=shingle_words), "bigint", text
    )


@self_contained
def close_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    pivots: int = 32,
    cell_size: int = 512,
) -> DataFrame:
    """Find all pairs ``a < b`` of ``fingerprint`` values with a Hamming distance of at most ``max_distance``.

    The number of ``pivots`` and the ``cell_size`` affect only performance.
    """
    rng = Random(0)
    pivot_values = [signed(rng.getrandbits(FINGERPRINT_BITS)) for _ in range(pivots)]
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ ({pivot}L)))" for pivot in pivot_values
    )
    distance_tables, _ = stage(
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", f"array({distances_sql}) AS distances")
    )

    def compute_block_distances(
        fingerprint: Column, block_mask: Column
    ) -> list[Column]:
        masked_pivots = (
            block_mask.bitwiseAND(pivot)
            for pivot in pivot_values[:_PIVOTS_PER_CELL_KEY]
        )
        return [
            bit_count(fingerprint.bitwiseXOR(pivot)) - bit_count(fingerprint)
            for pivot in masked_pivots
        ]

    # Each pivot prunes about two thirds of distant pairs, so check a few before comparing the full tables.
    prefilters = [
        f"abs(a.distances[{index}] - b.distances[{index}]) <= {max_distance}"
        for index in range(min(4, pivots))
    ]
    return (
        self_join_buckets(
            assign_hamming_buckets(
                distance_tables, max_distance, cell_size, compute_block_distances
            ),
            "a.fingerprint < b.fingerprint",
        )
        .filter(" AND ".join(prefilters))
        .filter(
            f"array_max(zip_with(a.distances, b.distances, (x, y) -> abs(x - y))) <= {max_distance}"
        )
        .filter(f"bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}")
        .selectExpr("a.fingerprint AS a", "b.fingerprint AS b")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` and ``kept``. Documents are linked if their
    :func:`simhash` fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest id
    in the connected component, and that document is marked as ``kept``.

    Null and empty texts form one group. Null ids sort last. Duplicate rows produce duplicate results, other
    columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns, deduplicated by document key."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    deduped_docs = dedupe_first(
        wrap_row_in_struct(docs, key=document_key()).withColumn("others", tiebreaker),
        "key",
        "others",
    )
    return deduped_docs.join(canonical_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )


@self_contained
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``leader``."""
    doc_fingerprints, _ = stage(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = close_fingerprints(doc_fingerprints, max_distance)
    components = linked_components(edges).selectExpr("node AS fingerprint", "component")
    fingerprint_stats = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("copies")
    )
    duplicates, _ = stage(
        fingerprint_stats.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_by_component = SkewAwareLookup(
        duplicates.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    canonical_by_fingerprint = canonical_by_component.join(
        duplicates, "inner", spread_by="fingerprint"
    ).select("fingerprint", "leader")
    members = SkewAwareLookup(canonical_by_fingerprint, "fingerprint").join(
        doc_fingerprints, "left", spread_by="key"
    )
    return members.withColumn("leader", coalesce("leader", "key"))


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for bits, text in zip(fingerprint_bits, texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
