"""Network analysis of zones. Each analysis starts from per-pair counts and scans the trips once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sqrt

from terrace.operators.graphs import connected_components, page_rank
from terrace.operators.joins import densify
from terrace.operators.ranking import global_rank
from terrace.plans.flows.matrix import count_trips_by_pair, with_zone_column
from terrace.runtime import checkpoint_and_coalesce


def zone_totals(flows: DataFrame) -> DataFrame:
    """Compute ``departures``, ``arrivals`` and ``main_destination`` (lowest code on ties) per zone with trips."""
    endpoints = flows.selectExpr(
        "stack(2, origin, destination, trips, 0L, destination, NULL, 0L, trips)"
    )
    return (
        endpoints.toDF("zone_code", "towards", "leaving", "arriving")
        .groupBy("zone_code")
        .agg(
            expr("sum(leaving) AS departures"),
            expr("sum(arriving) AS arrivals"),
            expr("min(struct(-leaving, towards)).towards AS main_destination"),
        )
    )


def zone_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return :func:`zone_totals`, ``net_inflow`` and ``arrival_rank`` for every zone."""
    totals = zones.join(
        zone_totals(count_trips_by_pair(trips, zones)), "zone_code", "left"
    )
    balance = totals.fillna(0, ["departures", "arrivals"]).selectExpr(
        "zone_code",
        "zone_name",
        "departures",
        "arrivals",
        "arrivals - departures AS net_inflow",
        "main_destination",
    )
    return global_rank(balance, "arrivals desc", "arrival_rank")


def with_distance(
    pairs: DataFrame, zones: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    """Add the zone centres as ``<from_col>_at`` and ``<to_col>_at``, and their Euclidean distance as ``km``."""
    with_coords = with_zone_column(
        pairs, zones, "struct(x_km AS x, y_km AS y)", "at", [from_col, to_col]
    )
    dx, dy = (expr(f"{from_col}_at.{axis} - {to_col}_at.{axis}") for axis in "xy")
    return with_coords.withColumn("km", sqrt(dx * dx + dy * dy))


def flow_map_lines(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one line per connected zone pair, with its endpoints, length and trip count in each direction."""
    lines = (
        count_trips_by_pair(trips, zones)
        .groupBy(
            expr("least(origin, destination) AS zone_a"),
            expr("greatest(origin, destination) AS zone_b"),
        )
        .agg(
            expr("sum(if(origin < destination, trips, 0)) AS trips_ab"),
            expr("sum(if(origin > destination, trips, 0)) AS trips_ba"),
        )
    )
    coord_exprs = [
        f"zone_{endpoint}_at.{axis} AS {endpoint}_{axis}"
        for endpoint in "ab"
        for axis in "xy"
    ]
    return with_distance(lines, zones, "zone_a", "zone_b").selectExpr(
        *lines.columns, *coord_exprs, "km"
    )


def hub_scores(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each zone's ``arrivals`` and its PageRank in the trip graph, which also accounts for indirect flows."""
    flows = checkpoint_and_coalesce(count_trips_by_pair(trips, zones))
    scores = page_rank(zones.select("zone_code"), flows, damping)
    arrivals = zone_totals(flows).select("zone_code", "arrivals")
    return densify(arrivals, scores, "zone_code").select(
        "zone_code", "arrivals", "score"
    )


def travel_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's ``area`` (connected component of main flows), with the area's size and ``containment``.

    Containment is the share of the trips starting in an area that also end in it.
    """
    flows = checkpoint_and_coalesce(count_trips_by_pair(trips, zones))
    edges = zone_totals(flows).select("zone_code", "main_destination")
    areas = connected_components(zones.select("zone_code"), edges).toDF(
        "zone_code", "area", "area_zones"
    )
    containment = (
        with_zone_column(flows, areas, "area", "area")
        .groupBy(expr("origin_area AS area"))
        .agg(
            expr(
                "sum(if(origin_area = destination_area, trips, 0)) / sum(trips) AS containment"
            )
        )
    )
    return areas.join(containment, "area", "left").select(*areas.columns, "containment")
