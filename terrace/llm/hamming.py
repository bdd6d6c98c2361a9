"""Bucket 64-bit fingerprints so that any two within a given Hamming distance share a bucket.

By the pigeonhole principle, two fingerprints that differ in ``r`` bits match on at least one of any
``r + 1`` disjoint bit blocks, so each fingerprint is assigned to one bucket per block. Oversized buckets,
caused by a large corpus or a large cluster of near-duplicates, are split recursively on their unused bits.
No pair is missed, and a self-join within the buckets costs a bounded number of comparisons per row.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    lit,
    xxhash64,
)

from terrace.functions.values import collection_literal
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import stage

FINGERPRINT_BITS = 64

BlockKey = Callable[[Column, Column], list[Column]]


def block_bits(fingerprint: Column, block: Column) -> list[Column]:
    """Return the default bucket key: the fingerprint bits selected by the block mask."""
    return [fingerprint.bitwiseAND(block)]


def assign_hamming_buckets(
    fingerprints: DataFrame,
    radius: int,
    max_bucket_size: int,
    key: BlockKey = block_bits,
) -> DataFrame:
    """Return one row per fingerprint and bucket (``cell``). Any two fingerprints within ``radius`` share a bucket.

    ``fingerprints`` must have one row per distinct ``fingerprint``. ``key`` returns the bucket key columns, which
    must be equal for fingerprints that match on the block. Requires an active scratch scope.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"the distance lies from 0 to {FINGERPRINT_BITS - 1} bits, not at {radius}"
        )
    members = fingerprints.withColumns(
        {"cell": lit(0).cast("bigint"), "free": lit(-1).cast("bigint")}
    )
    masks, finalized = [-1], []
    while True:
        members = _split_buckets(members, masks, radius + 1, key)
        bucket_sizes = members.groupBy("cell", "free").count()
        oversized = SkewAwareLookup(
            bucket_sizes.filter(
                (col("count") > max_bucket_size) & (bit_count("free") > radius)
            ),
            ["cell", "free"],
        )
        if not oversized.rows:
            break
        finalized.append(oversized.join(members, "left_anti", spread_by="fingerprint"))
        pending = oversized.join(members, "left_semi", spread_by="fingerprint")
        members, metrics = stage(pending, free=collect_set("free"))
        masks = metrics["free"]
    buckets = reduce(DataFrame.unionByName, finalized, members).drop("free")
    # Stage the union, or Spark would push a semi-join below it and sort all buckets once per level.
    return stage(buckets)[0] if finalized else buckets


def self_join_buckets(
    buckets: DataFrame, condition: str, how: str = "inner"
) -> DataFrame:
    """Self-join the rows of each bucket on a SQL condition, with the two sides aliased ``a`` and ``b``."""
    return buckets.alias("a").join(
        buckets.alias("b"), expr(f"a.cell = b.cell AND {condition}"), how
    )


def signed(bits: int) -> int:
    """Convert an unsigned 64-bit pattern to Spark's signed long."""
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _split_buckets(
    members: DataFrame, masks: Iterable[int], num_blocks: int, key: BlockKey
) -> DataFrame:
    """Assign each row to one sub-bucket per block of its ``free`` bitmask, which must be one of ``masks``."""
    blocks_by_mask = collection_literal(
        {str(mask): _split_bitmask(mask, num_blocks) for mask in masks},
        "map<string, array<bigint>>",
    )
    block = col("block")
    sub_bucket_columns = {
        "cell": xxhash64("cell", block, *key(col("fingerprint"), block)),
        "free": col("free").bitwiseXOR(block),
    }
    per_block = members.withColumn(
        "block", explode(blocks_by_mask[col("free").cast("string")])
    )
    return per_block.withColumns(sub_bucket_columns).drop("block")


def _split_bitmask(mask: int, num_blocks: int) -> list[int]:
    bits = [
        1 << position for position in range(FINGERPRINT_BITS) if mask >> position & 1
    ]
    return [
        signed(sum(bits[block_index::num_blocks])) for block_index in range(num_blocks)
    ]
