"""Entry points of the flow workload. Jobs write to ``warehouse``, which defaults to a scratch warehouse."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.filters import drop_self_loops
from terrace.operators.matrices import MAX_WIDE_LABELS
from terrace.operators.measures import value_counts
from terrace.operators.ranking import rank_by_count
from terrace.operators.sampling import oversample_stratum
from terrace.plans.flows import estimates, matrix, models, network, pipeline
from terrace.plans.flows.chaining import infer_destinations
from terrace.plans.flows.matrix import OD_KEYS
from terrace.plans.flows.validation import upload_delays, validate_trips
from terrace.runtime import scratch_scope, self_contained
from terrace.sources.inputs import read_input, stream_input
from terrace.sources.matrix_file import read_matrix
from terrace.sources.warehouse import Warehouse

REQUIRED_COLUMNS = (
    "scan_id",
    "origin",
    "destination",
    "started_at",
    "ended_at",
    "received_at",
)
# Trips received before this cutoff belong to the initial load of the daily counts.
INITIAL_LOAD_END = datetime(2025, 3, 17, tzinfo=UTC)
HUB_FRACTION = 0.6


def od_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled origin-destination matrix with one row per ordered zone pair."""
    return matrix.od_matrix(*_inputs(spark, data_dir))


def od_matrix_wide(
    spark: SparkSession, data_dir: str, *, max_columns: int = MAX_WIDE_LABELS
) -> DataFrame:
    """Return the square matrix for reporting tools: one row and one column per zone, sorted and zero-filled."""
    return matrix.od_matrix(
        *_inputs(spark, data_dir), wide=True, max_labels=max_columns
    )


def od_matrix_end_to_end(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the raw trips and their wide matrix as CSV, then read back the cells of the exported matrix."""
    warehouse = warehouse or Warehouse.scratch(spark)
    paths = warehouse.path("export", "trips"), warehouse.path("export", "od_matrix")
    _, matrix_path = pipeline.export_matrix(*_inputs(spark, data_dir), *paths)
    return read_matrix(spark, matrix_path, *OD_KEYS, "trips")


def od_matrix_validated(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine duplicate scans and rows with invalid zones, then build the matrix of valid and rejected counts."""
    return pipeline.build_validated_matrix(
        *_inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def od_daily_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (INITIAL_LOAD_END,),
) -> DataFrame:
    """Merge new trips, including late-arriving records, into the stored counts per day and pair."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stream = stream_input(spark, data_dir, "trips")
    zones = read_input(spark, data_dir, "zones")
    checkpoint = warehouse.path("streams", "daily_flows")
    return pipeline.update_daily_counts(
        stream, zones, pipeline.daily_flows(warehouse), checkpoint, cutoffs
    )


def od_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per observed pair of different zone codes, including unknown codes, and rank by volume."""
    ranked = rank_by_count(
        drop_self_loops(read_input(spark, data_dir, "trips")), OD_KEYS, name="flow_rank"
    )
    return ranked.withColumnRenamed("count", "trips")


def od_district_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide matrix of trips between the six districts."""
    return matrix.district_matrix(*_inputs(spark, data_dir))


def od_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix with each cell's percentage of all trips and its location quotient."""
    return matrix.normalize_od_matrix(matrix.od_matrix(*_inputs(spark, data_dir)))


def od_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one zero-filled matrix each for morning, midday, evening and night."""
    return matrix.od_by_time_of_day(*_inputs(spark, data_dir))


def od_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals, net inflow and main destination per zone, ranked by arrivals."""
    return network.zone_balance(*_inputs(spark, data_dir))


def od_flow_map_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow map lines with coordinates, length and the trip count in each direction."""
    return network.flow_map_lines(*_inputs(spark, data_dir))


@self_contained
def od_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip network."""
    return network.hub_scores(*_inputs(spark, data_dir))


@self_contained
def od_travel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into commuting areas by their main flows, and compute each area's self-containment."""
    return network.travel_areas(*_inputs(spark, data_dir))


def od_distinct_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct card holders travelling to each zone."""
    return estimates.estimate_distinct_cards(*_inputs(spark, data_dir))


def od_travel_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of travel time per pair."""
    return estimates.estimate_travel_time_quantiles(*_inputs(spark, data_dir))


def od_heavy_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent origin-destination pairs among the raw zone codes."""
    return estimates.find_frequent_pairs(read_input(spark, data_dir, "trips"))


@self_contained
def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the matrix to match each zone's observed departure and arrival totals."""
    return models.balanced_matrix(*_inputs(spark, data_dir))


def od_gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's observed trips and the trips predicted from zone size and distance."""
    return models.fit_gravity_model(*_inputs(spark, data_dir))


@self_contained
def zones_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by their hourly departure profiles."""
    return models.cluster_zone_profiles(*_inputs(spark, data_dir))


def trips_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's number of copies and its status: valid, or its first rejection reason."""
    return validate_trips(*_inputs(spark, data_dir)).select(
        "scan_id", "copies", "status"
    )


def trips_infer_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journeys without a known destination, inferring it from the origin of the card's next journey."""
    return infer_destinations(*_inputs(spark, data_dir))


def trips_upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload delays in days per channel, which show how long daily counts remain provisional."""
    return upload_delays(read_input(spark, data_dir, "trips"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "trips"), read_input(spark, data_dir, "zones")
