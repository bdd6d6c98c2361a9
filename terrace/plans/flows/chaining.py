"""Trip chaining: infer destinations by assuming that a traveller's next journey starts where the last one ended."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from terrace.functions.dates import MICROS_PER_HOUR, elapsed_micros
from terrace.operators.columns import union_all
from terrace.operators.loads import dedupe_first
from terrace.operators.ranking import global_row_number
from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import self_contained, stage


@self_contained
def infer_destinations(
    trips: DataFrame, zones: DataFrame, max_gap_hours: float = 24
) -> DataFrame:
    """Return journeys with a known origin but no known destination, with ``next_scan_id`` and ``inferred_destination``.

    Scans are deduplicated into journeys by keeping the lowest ``scan_id`` per ticket. The next journey is the
    following one on the same card, ordered by start time and scan id, provided it starts within ``max_gap_hours``.
    Its origin becomes the inferred destination if it is in ``zones`` and differs from the current origin.

    Journeys get global row numbers in one distributed sort, and each is self-joined to the next row.
    A window partitioned by card would cause skew by sending all rows of a shared travel pass to one task.
    """
    scans = trips.selectExpr("*", "if(ticket_id IS NULL, scan_id, NULL) AS unticketed")
    journeys = dedupe_first(scans, ["ticket_id", "unticketed"], "scan_id")
    zone_lookup = SkewAwareLookup(
        zones.selectExpr("zone_code", "true AS is_listed"), "zone_code"
    )
    for zone_col in ("origin", "destination"):
        journeys = zone_lookup.join(journeys, "left", on=zone_col, spread_by="scan_id")
        journeys = journeys.withColumn(
            zone_col, when(col("is_listed"), col(zone_col))
        ).drop("is_listed")
    needs_destination = expr("origin IS NOT NULL AND destination IS NULL AS is_open")
    journeys, _ = stage(
        journeys.select("scan_id", "card_id", "started_at", "origin", needs_destination)
    )

    is_chainable = expr("card_id IS NOT NULL AND started_at IS NOT NULL")
    numbered_df = global_row_number(
        journeys.filter(is_chainable), ["card_id", "started_at", "scan_id"], "number"
    )
    next_df = numbered_df.selectExpr(
        "number - 1 AS number", "struct(scan_id, card_id, started_at, origin) AS next"
    )
    gap_micros = elapsed_micros(col("started_at"), col("next.started_at"))
    is_continuation = (col("next.card_id") == col("card_id")) & (
        gap_micros <= max_gap_hours * MICROS_PER_HOUR
    )
    joined_df = numbered_df.filter("is_open").join(next_df, "number", "left")
    joined_df = joined_df.withColumn("next", when(is_continuation, col("next")))
    return union_all(
        joined_df, journeys.filter(col("is_open") & ~is_chainable)
    ).selectExpr(
        "scan_id",
        "card_id",
        "origin",
        "next.scan_id AS next_scan_id",
        "nullif(next.origin, origin) AS inferred_destination",
    )
