"""Transport planning models fitted to the origin-destination matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, exp, expr, lit

from terrace.functions.dates import utc_hour
from terrace.functions.values import collection_literal
from terrace.operators.matrices import balance_matrix
from terrace.operators.models import k_means, least_squares
from terrace.plans.flows.matrix import (
    OD_KEYS,
    count_trips_by_pair,
    filter_known_trips,
    with_zone_column,
)
from terrace.plans.flows.network import with_distance
from terrace.runtime import pin, checkpoint_with_metrics

BALANCING_ITERATIONS = 20
PROFILE_CLUSTERS = 4


def balanced_matrix(
    trips: DataFrame, zones: DataFrame, iterations: int = BALANCING_ITERATIONS
) -> DataFrame:
    """Return ``trips`` per observed pair, and ``balanced_trips`` after allocating rows with one unknown endpoint.

    A zone's target totals include its trips and the rows whose other endpoint is null or unknown. Arrival
    targets are scaled to the sum of the departure targets, as no matrix can satisfy both otherwise.
    """
    pairs = with_zone_column(
        trips.groupBy(*OD_KEYS).agg(expr("count(*) AS trips")),
        zones,
        "zone_code",
        "listed",
    )
    pairs = pairs.selectExpr(
        "origin_listed AS origin", "destination_listed AS destination", "trips"
    )
    counts, totals = checkpoint_with_metrics(
        pairs.filter("origin IS DISTINCT FROM destination")
        .groupBy(*OD_KEYS)
        .agg(expr("sum(trips) AS trips")),
        **{key: expr(f"sum(if({key} IS NULL, 0, trips))") for key in OD_KEYS},
    )
    scale = totals["origin"] / totals["destination"] if totals["destination"] else 1.0
    cells = _with_marginal_totals(counts).dropna(subset=OD_KEYS)
    cells = cells.withColumns(
        {"balanced_trips": expr("double(trips)"), "arrivals": col("arrivals") * scale}
    )
    balanced = balance_matrix(
        cells, *OD_KEYS, "balanced_trips", "departures", "arrivals", iterations
    )
    return balanced.select(*OD_KEYS, "trips", "balanced_trips")


def fit_gravity_model(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit a log-linear gravity model and predict each pair's ``expected_trips`` from zone totals and distance.

    ``distance_exponent`` measures distance decay. Pairs without a positive distance are excluded,
    and both columns are null if the remaining pairs leave the fit underdetermined.
    """
    flows = _with_marginal_totals(count_trips_by_pair(trips, zones))
    valid_flows = with_distance(flows, zones, *OD_KEYS).filter(
        "km > 0 AND km < double('inf')"
    )
    log_exprs = [
        f"ln({name}) AS ln_{name}" for name in ("trips", "departures", "arrivals", "km")
    ]
    pairs = pin(valid_flows.selectExpr(*OD_KEYS, "trips", "km", *log_exprs))

    feature_cols = ["ln_departures", "ln_arrivals", "ln_km"]
    expected = exponent = lit(None).cast("double")
    if fit := least_squares(pairs, "ln_trips", feature_cols):
        intercept, slopes = fit
        expected = exp(
            sum(
                (col(name) * slope for name, slope in zip(feature_cols, slopes)),
                lit(intercept),
            )
        )
        exponent = lit(slopes[-1])
    return pairs.select(
        *OD_KEYS,
        "trips",
        "km",
        expected.alias("expected_trips"),
        exponent.alias("distance_exponent"),
    )


def cluster_zone_profiles(
    trips: DataFrame, zones: DataFrame, num_clusters: int = PROFILE_CLUSTERS
) -> DataFrame:
    """Cluster zones by their share of departures per UTC hour, returning ``cluster`` and centroid ``distance``.

    Zones without departures are excluded. Clusters are numbered from 1 in order of their lowest zone code.
    """
    valid_trips = filter_known_trips(trips.filter("started_at IS NOT NULL"), zones)
    hourly = valid_trips.groupBy(
        expr("origin AS zone_code"), utc_hour(col("started_at")).alias("hour")
    ).count()
    shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    profiles = hourly.groupBy("zone_code").agg(
        expr("sum(count) AS departures"), expr(f"array({shares}) AS shares")
    )

    clustered = k_means(profiles, "shares", num_clusters)
    min_codes = sorted(
        clustered.groupBy("cluster").agg(F.min("zone_code")).collect(),
        key=lambda row: row[1],
    )
    cluster_id = array_position(
        collection_literal([row.cluster for row in min_codes], "array<int>"),
        col("cluster"),
    )
    return clustered.select(
        "zone_code", "departures", cluster_id.cast("int").alias("cluster"), "distance"
    )


def _with_marginal_totals(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*",
        "sum(trips) OVER (PARTITION BY origin) AS departures",
        "sum(trips) OVER (PARTITION BY destination) AS arrivals",
    )
