"""Entry points for the catalog workload.

Jobs write their tables to ``warehouse``, or to a scratch warehouse if none is given. Jobs and reports read
upstream tables from ``warehouse`` when they exist there, and otherwise derive them from the landed tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.columns import union_labelled
from terrace.operators.filters import filter_at_least, filter_complete
from terrace.operators.measures import histogram
from terrace.operators.ranking import global_row_number, paginate
from terrace.plans.catalog import (
    analysis,
    history,
    pipeline,
    quality,
    raw_layer,
    records,
    reports,
    typed_layer,
)
from terrace.plans.catalog.records import (
    GAME_FIELDS,
    KINDS,
    LOOKUP_FIELDS,
    LOOKUP_KINDS,
    RATING_FIELDS,
)
from terrace.plans.catalog.tables import CatalogTables
from terrace.runtime import map_concurrently, pin, scratch_scope, self_contained
from terrace.sources.inputs import read_input
from terrace.sources.pages import take_first_records, read_paged_json
from terrace.sources.warehouse import Warehouse, materialize

# Default maximum number of games per run in a capped read.
MAX_RECORDS = 1_000


def catalog_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run the raw, typed and report layers in order, and return the score and rank of each report row."""
    tables = CatalogTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    outputs = pipeline.catalog_pipeline(
        tables.pages(), warehouse, loaded_at, tables.landed_raw()
    )
    report_columns = {
        "top_rated_games": ("rating", "rating_rank"),
        "platform_game_counts": ("game_count", "popularity_rank"),
        "genre_summary": ("NULL", "name_rank"),
        "platform_summary": ("NULL", "name_rank"),
    }
    return union_labelled(
        {
            name: outputs[name].selectExpr(
                "source_id", "name", f"double({score}) AS score", f"{rank} AS place"
            )
            for name, (score, rank) in report_columns.items()
        },
        "report",
    )


def catalog_bronze_ingest(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append landed records with new ids to the three raw tables, and return all rows of those tables."""
    tables = CatalogTables(spark, data_dir)
    raw_dfs = pipeline.ingest_all(
        tables.pages(), warehouse or Warehouse.scratch(spark), tables.landed_raw()
    )
    return union_labelled(raw_dfs, "endpoint").drop(*records.LANDING_ORDER)


def catalog_silver_games(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert the first raw record of each game into the typed games table."""
    raw_df = CatalogTables(spark, data_dir, warehouse).raw("games")
    return typed_layer.load_typed(
        raw_df, "games", warehouse or Warehouse.scratch(spark), loaded_at
    )


def catalog_silver_lookups(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the first raw record of each genre and platform into their typed tables."""
    tables = CatalogTables(spark, data_dir, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)

    def load_lookup(kind: str) -> DataFrame:
        return typed_layer.load_typed(tables.raw(kind), kind, warehouse)

    return union_labelled(map_concurrently(spark, LOOKUP_KINDS, load_lookup), "kind")


def catalog_game_platform_bridge(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the game-platform bridge table from the platform arrays in the raw games."""
    parsed_df = records.parse_stored_records(
        CatalogTables(spark, data_dir, warehouse).raw("games"), ["platforms"]
    )
    return typed_layer.rebuild_bridge(
        parsed_df, typed_layer.open_bridge(warehouse or Warehouse.scratch(spark))
    )


@scratch_scope()
def catalog_top_rated_games(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the report of all reliably rated games, ranked by rating."""
    ranked_df = reports.top_rated(
        CatalogTables(spark, data_dir, warehouse).typed("games", GAME_FIELDS)
    )
    return materialize(
        ranked_df,
        warehouse or Warehouse.scratch(spark),
        "report",
        "top_rated_games",
        key="source_id",
    )


@scratch_scope()
def catalog_lookup_summaries(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the summaries of genres and platforms that have a name and a slug, numbered in name order."""
    tables = CatalogTables(spark, data_dir, warehouse)
    warehouse = warehouse or Warehouse.scratch(spark)

    def rebuild_summary(kind: str) -> DataFrame:
        summary_df = reports.dimension_summary(tables.typed(kind, LOOKUP_FIELDS))
        return materialize(
            summary_df, warehouse, "report", reports.SUMMARY_REPORTS[kind]
        )

    return union_labelled(
        map_concurrently(spark, LOOKUP_KINDS, rebuild_summary), "kind"
    )


@scratch_scope()
def catalog_platform_game_counts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the report of game counts per platform, ranked by popularity."""
    tables = CatalogTables(spark, data_dir, warehouse)
    ranked_df = reports.dimension_popularity(
        tables.typed("platforms", LOOKUP_FIELDS), tables.bridge()
    )
    return materialize(
        ranked_df,
        warehouse or Warehouse.scratch(spark),
        "report",
        "platform_game_counts",
    )


def catalog_quality_tests(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run key and not-null checks on the raw records and the top-rated report, using the stored report if any."""
    tables = CatalogTables(spark, data_dir, warehouse)
    is_stored = warehouse is not None and warehouse.holds("report", "top_rated_games")
    report_df = (
        warehouse.folder("report", "top_rated_games").read() if is_stored else None
    )
    return quality.catalog_test_results(
        {kind: tables.raw(kind) for kind in KINDS}, report_df
    )


def catalog_report_key_tests(
    spark: SparkSession, warehouse_root: str, *, table: str = "top_rated_games"
) -> DataFrame:
    """Run key checks on a report stored in the warehouse at INPUT, without rebuilding or modifying it."""
    return quality.run_report_key_tests(
        Warehouse(spark, warehouse_root).folder("report", table).read()
    )


@self_contained
def catalog_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, rejected, skipped, inserted and duplicate records per run and endpoint."""
    raw_dfs = {kind: read_input(spark, data_dir, f"raw_{kind}") for kind in KINDS}
    return raw_layer.audit_loads(CatalogTables(spark, data_dir).pages(), raw_dfs)


def catalog_capped_read(
    spark: SparkSession, data_dir: str, *, max_records: int | None = MAX_RECORDS
) -> DataFrame:
    """Read the landed games of each run in page order, up to an optional limit."""
    pages = CatalogTables(spark, data_dir).pages().filter("endpoint = 'games'")
    games = records.parse_fields(
        take_first_records(pages, "results", "page_id", max_records, per="run_at"),
        ["name"],
    )
    return games.select(
        "run_at", "seq", "page_id", "page_position", "source_id", "name"
    )


def catalog_page_files(
    spark: SparkSession, folder: str, *, max_records: int | None = MAX_RECORDS
) -> DataFrame:
    """Read records in page order, up to a limit, from a fetcher's output folder at INPUT (one file per page)."""
    return records.parse_fields(
        read_paged_json(spark, folder, "results", max_records), ["name"]
    )


def catalog_missed_updates(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find stored games with upstream changes, which the append-only load never applies."""
    tables = CatalogTables(spark, data_dir, warehouse)
    return analysis.find_missed_updates(tables.raw("games"), tables.pages())


def catalog_unlisted_platforms(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find platform ids referenced by games but missing from the platform table, and thus the popularity report."""
    tables = CatalogTables(spark, data_dir, warehouse)
    return analysis.find_unlisted_platforms(
        tables.bridge(), tables.typed("platforms", ())
    )


@self_contained
def catalog_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    top: int = 15,
) -> DataFrame:
    """Compute the dashboard's summary counts, rating range, default threshold and most popular platforms."""
    tables = CatalogTables(spark, data_dir, warehouse)
    genres, platforms = (tables.typed(kind, LOOKUP_FIELDS) for kind in LOOKUP_KINDS)
    return analysis.build_dashboard(
        *tables.games_and_bridge(RATING_FIELDS), genres, platforms, top
    )


def games_upsert_changes(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the landed runs into a typed games table, preserving existing ids and assigning new ones in sequence."""
    tables = CatalogTables(spark, data_dir)
    return typed_layer.apply_game_changes(
        tables.pages(), tables.raw("games"), warehouse or Warehouse.scratch(spark)
    )


def games_version_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each game's name, rating and vote count, with validity intervals."""
    tables = CatalogTables(spark, data_dir)
    return history.update_history(
        tables.raw("games"), tables.pages(), warehouse or Warehouse.scratch(spark)
    )


def games_above_rating_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return top-rated games at or above a rating threshold (the dashboard's by default), with their overall ranks."""
    games = CatalogTables(spark, data_dir, warehouse).typed("games", RATING_FIELDS)
    return filter_at_least(reports.top_rated(games), "rating", threshold)


@self_contained
def games_rating_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    bins: int = 20,
) -> DataFrame:
    """Compute an equal-width histogram of the ratings of the top-rated games."""
    games = reports.top_games(
        CatalogTables(spark, data_dir, warehouse).typed("games", RATING_FIELDS)
    )
    return histogram(pin(games.select("rating")), "rating", bins).withColumnRenamed(
        "count", "games"
    )


def games_alphabetical_index(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all games that have a name, numbered from 1 by name in code point order."""
    named_games = filter_complete(
        CatalogTables(spark, data_dir, warehouse).typed("games", ["name"]), "name"
    )
    return global_row_number(named_games, ["name", "source_id"], "name_rank")


def games_ranked_page(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    offset: int = 20,
    limit: int = 10,
) -> DataFrame:
    """Return one page of the top-rated games in descending rating order, for a table viewer."""
    games = reports.top_games(
        CatalogTables(spark, data_dir, warehouse).typed("games", RATING_FIELDS)
    )
    return paginate(games, ["rating desc", "source_id"], limit, offset).select(
        "place", *games.columns
    )


def genre_rating_summary(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each genre's game count, its vote count and the mean rating of its reliably rated games."""
    tables = CatalogTables(spark, data_dir, warehouse)
    return analysis.genre_ratings(tables.raw("games"), tables.typed("genres", ["name"]))


def platform_top_games(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    top: int = 15,
) -> DataFrame:
    """Return the top reliably rated games for each platform."""
    return analysis.best_per_platform(
        *CatalogTables(spark, data_dir, warehouse).games_and_bridge(RATING_FIELDS), top
    )


@self_contained
def platform_release_year_share(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each platform's share of releases per year."""
    return analysis.release_year_shares(
        *CatalogTables(spark, data_dir, warehouse).games_and_bridge(["released"])
    )


def platform_overlap_matrix(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """For each pair of platforms, count the games on the first that are also on the second."""
    tables = CatalogTables(spark, data_dir, warehouse)
    return analysis.platform_overlap(tables.bridge(), tables.typed("platforms", ()))
