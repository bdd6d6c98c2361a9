"""Origin-destination matrices.

A *trip* is a row between two different known zones; codes match exactly and rows are not deduplicated.
Trips are pre-aggregated by pair within each input partition, so high-volume zones do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide

from terrace.functions.dates import utc_hour, utc_hour_start
from terrace.functions.names import ColumnNames
from terrace.functions.values import band_label, percentage
from terrace.operators.filters import drop_self_loops
from terrace.operators.joins import densify, pair_grid
from terrace.operators.matrices import (
    MAX_WIDE_LABELS,
    flow_counts,
    pivot_matrix,
    collect_sorted_labels,
)

OD_KEYS = ["origin", "destination"]

# Time-of-day bands as (UTC end hour, label).
DAY_BANDS = (
    (6, "night"),
    (10, "morning"),
    (16, "midday"),
    (19, "evening"),
    (24, "night"),
)
DISTRICTS = ("central", "east", "isles", "north", "south", "west")


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows whose origin and destination both exist in ``zones``."""
    zone_codes = zones.select("zone_code")
    for key in OD_KEYS:
        df = df.join(zone_codes, F.expr(f"{key} = zone_code"), "left_semi")
    return df


def with_zone_column(
    df: DataFrame,
    zones: DataFrame,
    expr: str,
    suffix: str,
    join_keys: Sequence[str] = OD_KEYS,
) -> DataFrame:
    """Add ``<key>_<suffix>`` for each join key: SQL ``expr`` evaluated on its zone, or null for an unknown zone."""
    for key in join_keys:
        df = df.join(
            zones.selectExpr(f"zone_code AS {key}", f"{expr} AS {key}_{suffix}"),
            key,
            "left",
        )
    return df


def filter_known_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows between two different known zones."""
    return filter_known_zones(drop_self_loops(trips), zones)


def count_trips_by_pair(
    trips: DataFrame, zones: DataFrame, by: ColumnNames = ()
) -> DataFrame:
    """Count ``trips`` per observed origin-destination pair within each ``by`` group."""
    return filter_known_zones(flow_counts(drop_self_loops(trips), by=by), zones)


def zero_fill_matrix(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Expand counts to every ordered zone pair, so pairs without trips are reported as 0 rather than omitted."""
    return densify(counts, pair_grid(zones.select("zone_code")), OD_KEYS)


def od_matrix(
    trips: DataFrame,
    zones: DataFrame,
    wide: bool = False,
    max_labels: int = MAX_WIDE_LABELS,
) -> DataFrame:
    """Build the complete, zero-filled matrix with one row per cell.

    With ``wide``, return ``origin`` and one column per zone (up to ``max_labels``), with rows and columns sorted.
    """
    counts = flow_counts(drop_self_loops(trips))
    if wide:
        return pivot_matrix(
            counts,
            *OD_KEYS,
            "trips",
            collect_sorted_labels(zones.select("zone_code"), max_labels),
        )
    return zero_fill_matrix(counts, zones)


def district_matrix(
    trips: DataFrame, zones: DataFrame, districts: Sequence[str] = DISTRICTS
) -> DataFrame:
    """Build the wide matrix of trips between different districts."""
    flows = with_zone_column(
        flow_counts(drop_self_loops(trips)), zones, "district", "district"
    )
    district_flows = flows.selectExpr(
        "origin_district AS origin", "destination_district AS destination", "trips"
    )
    return pivot_matrix(district_flows, *OD_KEYS, "trips", districts)


def normalize_od_matrix(matrix: DataFrame) -> DataFrame:
    """Add each cell's ``percentage`` of all trips and its ``location_quotient``.

    The quotient is the observed count divided by the count expected from the row and column totals if
    origin and destination were independent, so a value above 1 marks an overrepresented pair.
    """
    trips = col("trips").cast("double")
    total = matrix.agg(F.sum("trips")).scalar()
    row_total, column_total = (
        F.sum(trips).over(Window.partitionBy(key)) for key in OD_KEYS
    )
    quotient = try_divide(trips * total, row_total * column_total)
    return matrix.withColumns(
        {"percentage": percentage(trips, total), "location_quotient": quotient}
    )


def od_by_time_of_day(
    trips: DataFrame,
    zones: DataFrame,
    ts_col: str = "started_at",
    bands: Sequence[tuple[int, str]] = DAY_BANDS,
) -> DataFrame:
    """Build one zero-filled matrix per time-of-day ``band``. Trips with a null timestamp are excluded."""
    counts = flow_counts(
        drop_self_loops(trips).withColumn(
            "band", band_label(utc_hour(col(ts_col)), bands)
        ),
        by="band",
    )
    all_bands = explode(lit(sorted({label for _, label in bands})))
    return densify(
        counts,
        pair_grid(zones.select("zone_code")).withColumn("band", all_bands),
        ["band", *OD_KEYS],
    )


def hourly_movements(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into departure and arrival events by zone and UTC hour, dropping events with a null time."""
    events = trips.selectExpr(
        "stack(2, origin, started_at, 1L, 0L, destination, ended_at, 0L, 1L)"
    )
    timestamped = events.toDF(
        "zone_code", "hour_start", "departures", "arrivals"
    ).filter("hour_start IS NOT NULL")
    return timestamped.withColumn("hour_start", utc_hour_start(col("hour_start")))
