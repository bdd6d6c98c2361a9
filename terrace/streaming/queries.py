"""Entry points for the streaming jobs. Each returns its target table after processing the available files.

When rerun with the same ``warehouse``, a stream resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.functions.dates import utc_date
from terrace.operators.columns import select_available
from terrace.operators.filters import drop_self_loops
from terrace.plans.catalog import raw_layer, records
from terrace.plans.catalog.tables import CatalogTables
from terrace.plans.flows.matrix import (
    OD_KEYS,
    zero_fill_matrix,
    hourly_movements,
    count_trips_by_pair,
    filter_known_trips,
)
from terrace.plans.listings.cleaning import flatten_listings
from terrace.plans.listings.settings import FIELDS
from terrace.sources.inputs import read_input, stream_input
from terrace.sources.warehouse import Warehouse
from terrace.streaming import loads, tables


def stream_catalog_append_new_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append games not seen in an earlier run to the raw table and return the rows sourced from catalog pages."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = raw_layer.open_raw_table(
        warehouse, "games", CatalogTables(spark, data_dir).landed_raw().get("games")
    )
    incoming_df = records.extract_landed_records(
        stream_input(spark, data_dir, "catalog_pages", files_per_batch), "games"
    )
    stored_df = loads.stream_append_new_keys(
        raw_layer.to_raw_rows(incoming_df),
        table,
        "source_id",
        warehouse.path("streams", "raw_games"),
        order_by=records.LANDING_ORDER,
        run="run_at",
        every=every,
    )
    appended_df = stored_df.filter("page_id IS NOT NULL")
    return appended_df.select(
        "page_id", "page_position", "source_id", "raw_json", "ingested_at"
    )


def stream_games_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each game's typed row from its latest run, even when pages arrive out of order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    pages_df = stream_input(spark, data_dir, "catalog_pages", files_per_batch)
    games_df = records.to_typed(
        records.extract_landed_games(pages_df, records.GAME_FIELDS)
    )
    stored_df = loads.stream_upsert(
        games_df,
        tables.latest_games(warehouse),
        warehouse.path("streams", "games"),
        every,
    )
    return stored_df.selectExpr(
        "source_id", *records.GAME_FIELDS, "run_at AS updated_at"
    )


def stream_listings_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each listing's full row from its latest run, even when records arrive out of order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    flattened_df = flatten_listings(
        stream_input(spark, data_dir, "listing_records", files_per_batch)
    )
    listings_df = select_available(
        flattened_df.filter("id IS NOT NULL"), ["run_at", "record_no", *FIELDS]
    )
    checkpoint = warehouse.path("streams", "listings")
    return loads.stream_upsert(
        listings_df, tables.latest_listings(warehouse), checkpoint, every
    )


def stream_od_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running origin-destination matrix that counts each scan once, even when duplicates arrive late."""
    warehouse = warehouse or Warehouse.scratch(spark)
    zones_df = read_input(spark, data_dir, "zones")
    scans_df = drop_self_loops(stream_input(spark, data_dir, "trips", files_per_batch))
    scans_df = scans_df.select(
        "scan_id", *OD_KEYS, utc_date(col("received_at")).alias("day")
    )
    seen = warehouse.folder("clean", "counted_scans", scans_df.schema)
    matrix = tables.running_matrix(warehouse)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        matrix.merge(
            count_trips_by_pair(
                loads.deduplicate_across_batches(
                    batch_df, seen, "scan_id", "day", load_id
                ),
                zones_df,
            ),
            load_id,
        )

    loads.run_batches(
        scans_df, warehouse.path("streams", "running_matrix"), write_batch, every
    )
    return zero_fill_matrix(matrix.read(), zones_df)


def stream_zone_hourly_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain departure and arrival counts per zone and event-time hour, updating past hours for late scans."""
    warehouse = warehouse or Warehouse.scratch(spark)
    trips_df = filter_known_trips(
        stream_input(spark, data_dir, "trips", files_per_batch),
        read_input(spark, data_dir, "zones"),
    )
    checkpoint = warehouse.path("streams", "zone_hours")
    return loads.stream_upsert(
        hourly_movements(trips_df), tables.zone_hours(warehouse), checkpoint, every
    )
