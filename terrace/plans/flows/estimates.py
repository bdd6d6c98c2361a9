"""Metrics computed from mergeable sketches and counts, which avoid shuffling individual trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
)

from terrace.functions.dates import MICROS_PER_SECOND, elapsed_units
from terrace.operators.filters import drop_self_loops
from terrace.operators.joins import densify
from terrace.operators.matrices import flow_counts
from terrace.plans.flows.matrix import OD_KEYS, filter_known_trips

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
CARD_SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of an origin-destination (OD) pair's trip count.
QUANTILE_ACCURACY = 200
# Minimum share of all rows for an OD pair to count as a corridor.
CORRIDOR_SHARE = 0.002


def estimate_distinct_cards(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every zone as ``destination``, with its exact ``trips`` count and approximate distinct ``cards`` count."""
    sketch = hll_sketch_agg("card_id", CARD_SKETCH_BITS)
    # An unmerged sketch's estimate depends on input order; after a self-union it depends only on the set of cards.
    card_count = hll_sketch_estimate(hll_union(sketch, sketch))
    counts_df = (
        filter_known_trips(trips, zones)
        .groupBy("destination")
        .agg(count("*").alias("trips"), card_count.alias("cards"))
    )
    return densify(
        counts_df, zones.selectExpr("zone_code AS destination"), "destination"
    )


def estimate_travel_time_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips with a positive duration per OD pair, and estimate their median and 90th percentile duration."""
    duration_seconds = elapsed_units(
        col("started_at"), col("ended_at"), MICROS_PER_SECOND
    )
    quantiles = percentile_approx(duration_seconds, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        filter_known_trips(trips.filter("ended_at > started_at"), zones)
        .groupBy(*OD_KEYS)
        .agg(
            count("*").alias("trips"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )


def find_frequent_pairs(
    trips: DataFrame, min_share: float = CORRIDOR_SHARE
) -> DataFrame:
    """Find the pairs of raw zone codes that account for at least ``min_share`` of all rows, excluding self-loops.

    Per-pair counts are as cheap to merge as a frequency sketch, so ``estimated_trips`` is the exact count.
    """
    counts_df = flow_counts(drop_self_loops(trips)).withColumnRenamed(
        "trips", "estimated_trips"
    )
    with_total_df = counts_df.withColumn(
        "total_trips", counts_df.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total_df.filter(
        col("estimated_trips") / col("total_trips") >= min_share
    )
