"""Entry points for cross-workload queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from terrace.functions.values import collection_literal
from terrace.operators.columns import union_labelled
from terrace.paths import StoragePath
from terrace.plans.catalog.records import KINDS, RATING_FIELDS, parse_stored_records
from terrace.plans.catalog.reports import is_top_game
from terrace.plans.flows.matrix import with_zone_column
from terrace.plans.overview.handover import ExportPublisher
from terrace.runtime import create_scratch_dir
from terrace.sources.inputs import read_input
from terrace.sources.warehouse import Warehouse


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each workload's raw, clean and report layers to show where rows are dropped."""
    counts_by_workload = {
        "catalog": _count_catalog_layer_rows(
            read_input(spark, data_dir, "raw_games", spread=True)
        ),
        "listings": _count_listing_layer_rows(
            read_input(spark, data_dir, "listing_records")
        ),
        "trips": _count_trip_layer_rows(
            read_input(spark, data_dir, "trips"), read_input(spark, data_dir, "zones")
        ),
    }
    return (
        union_labelled(counts_by_workload, "workload")
        .unpivot("workload", None, "layer", "row_count")
        .fillna(0)
    )


def exports_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    publications: int = 2,
) -> DataFrame:
    """Publish the flow and catalog exports to fixed paths and return a manifest of the output.

    Publishes twice by default, so the manifest also shows that republishing is idempotent.
    """
    publisher = ExportPublisher(
        spark, folder or create_scratch_dir(spark, "handover").path
    )
    trips = read_input(spark, data_dir, "trips", spread=True)
    zones = read_input(spark, data_dir, "zones")
    raw_tables = {
        kind: read_input(spark, data_dir, f"raw_{kind}", spread=True) for kind in KINDS
    }
    publisher.publish(trips, zones, raw_tables, times=max(1, publications))
    return publisher.manifest()


def exports_paths(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Return the directory containing only the latest version of each export in the warehouse at INPUT."""
    warehouse = Warehouse(spark, warehouse_root)
    names = StoragePath(spark, f"{warehouse.root}/export").names()
    paths = {
        name: version.path
        for name in names
        for version in warehouse.folder("export", name).current()
    }
    return spark.tvf.explode(collection_literal(paths, "map<string, string>")).toDF(
        "dataset", "path"
    )


def _count_catalog_layer_rows(raw_games: DataFrame) -> DataFrame:
    records = parse_stored_records(raw_games, RATING_FIELDS).withColumn(
        "top", is_top_game()
    )
    games = records.groupBy("source_id").agg(
        expr("count(*) AS rows"), expr("min_by(top, row_id) AS top")
    )
    return games.selectExpr(
        "sum(rows) AS raw",
        "count(source_id) AS clean",
        "count(source_id) FILTER (WHERE top) AS report",
    )


def _count_listing_layer_rows(records: DataFrame) -> DataFrame:
    counts_per_run = records.groupBy("id", "run_at").count()
    listings = counts_per_run.groupBy("id").agg(
        expr("sum(count) AS rows"), expr("count(*) AS runs")
    )
    return listings.selectExpr(
        "sum(rows) AS raw", "sum(runs) AS clean", "count(id) AS report"
    )


def _count_trip_layer_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zone_column(trips, zones, "true", "listed").selectExpr(
        "count(*) AS raw",
        "count_if(origin != destination) AS clean",
        "count_if(origin != destination AND origin_listed AND destination_listed) AS report",
    )
