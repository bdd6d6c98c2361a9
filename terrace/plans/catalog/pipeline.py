"""End-to-end catalog pipeline."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from terrace.plans.catalog import raw_layer, reports, typed_layer
from terrace.plans.catalog.records import KINDS
from terrace.runtime import map_concurrently, scratch_scope
from terrace.sources.warehouse import Warehouse, get_or_create_table, materialize


def ingest_all(
    pages: DataFrame, warehouse: Warehouse, earlier: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Ingest pages into the three raw tables, seeded from ``earlier``, and return the tables."""

    def ingest_raw_table(kind: str) -> DataFrame:
        table = raw_layer.open_raw_table(warehouse, kind, earlier.get(kind))
        raw_layer.ingest_pages(pages, kind, table)
        return table.read()

    return map_concurrently(warehouse.spark, KINDS, ingest_raw_table)


@scratch_scope()
def catalog_pipeline(
    pages: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    earlier: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Process landed pages through the raw, typed and report layers, and return the four reports by name.

    Tables within a layer load concurrently, and any failure stops the job before the next layer.
    Reruns are idempotent, even after an interruption: they add no extra rows and change no keys. Stored
    records are parsed once, and reports are rewritten only if a typed table has changed.
    """
    spark = warehouse.spark
    raw = ingest_all(pages, warehouse, earlier or {})
    bridge = typed_layer.open_bridge(warehouse)

    def load_typed_table(kind: str) -> DataFrame:
        return typed_layer.load_typed(
            raw[kind], kind, warehouse, loaded_at, bridge if kind == "games" else None
        )

    games, genres, platforms = map_concurrently(
        spark, ("games", "genres", "platforms"), load_typed_table
    ).values()
    report_builders = {
        "top_rated_games": lambda: reports.top_rated(games),
        "platform_game_counts": lambda: reports.dimension_popularity(
            platforms, bridge.read()
        ),
        "genre_summary": lambda: reports.dimension_summary(genres),
        "platform_summary": lambda: reports.dimension_summary(platforms),
    }
    write_counts = (
        len(warehouse.folder("clean", name).history())
        for name in typed_layer.TYPED_SCHEMAS
    )
    load_id = "typed-" + "-".join(map(str, write_counts))

    def refresh_report(name: str) -> DataFrame:
        report_folder = warehouse.folder("report", name)
        if load_id in report_folder.loads():
            return get_or_create_table(
                warehouse, "report", name, report_folder.read().schema
            ).read()
        return materialize(
            report_builders[name](), warehouse, "report", name, "source_id", load_id
        )

    return map_concurrently(spark, report_builders, refresh_report)
