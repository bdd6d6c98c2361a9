"""Target tables for the streaming jobs. Use these functions to open and ``read()`` a table while its stream runs."""

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from terrace.functions.dates import utc_date
from terrace.plans.catalog.records import LATEST_RUN_ORDER
from terrace.plans.flows.matrix import OD_KEYS
from terrace.plans.listings.cleaning import LATEST_RECORD_ORDER, get_declared_columns
from terrace.plans.listings.settings import FIELDS
from terrace.sources.keyed import KeyedTable, MergingTable
from terrace.sources.warehouse import Warehouse


def latest_games(warehouse: Warehouse) -> MergingTable:
    """Open the table of each game's latest typed row, with the run and page position used to order later arrivals."""
    schema = """
        source_id bigint, name string, rating double, ratings_count bigint, released date,
        run_at timestamp, page_id bigint, page_position int
    """
    table = KeyedTable(warehouse, "clean", "latest_games", schema, hashed="source_id")
    return MergingTable.of_first_rows(table, "source_id", LATEST_RUN_ORDER)


def latest_listings(warehouse: Warehouse) -> MergingTable:
    """Open the table of each listing's default fields from its latest run."""
    key, *attributes = get_declared_columns(FIELDS)
    schema = StructType(
        [key, *StructType.fromDDL("run_at timestamp, record_no bigint"), *attributes]
    )
    table = KeyedTable(warehouse, "report", "latest_listings", schema, hashed="id")
    return MergingTable.of_first_rows(table, "id", LATEST_RECORD_ORDER)


def running_matrix(warehouse: Warehouse) -> MergingTable:
    """Open the table of running distinct scan counts for each origin-destination pair with at least one scan."""
    schema = "origin string, destination string, trips bigint"
    return MergingTable.of_totals(
        KeyedTable(warehouse, "report", "running_matrix", schema, hashed=OD_KEYS),
        OD_KEYS,
    )


def zone_hours(warehouse: Warehouse) -> MergingTable:
    """Open the table of running departure and arrival counts per zone and UTC hour."""
    schema = (
        "zone_code string, hour_start timestamp, departures bigint, arrivals bigint"
    )
    table = KeyedTable(
        warehouse, "report", "zone_hours", schema, partition=utc_date(col("hour_start"))
    )
    return MergingTable.of_totals(table, ["zone_code", "hour_start"])
