"""Schemas, parsing and deduplication rules for catalog records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrace.operators.cleaning import parse_iso_dates
from terrace.operators.filters import filter_any_of
from terrace.operators.loads import dedupe_first
from terrace.operators.records import explode_bridge, parse_json_records
from terrace.sources.pages import (
    explode_records,
    parse_pages,
    extract_typed_page_records,
)

FIELD_TYPES = {
    "id": "bigint",
    "name": "string",
    "slug": "string",
    "rating": "double",
    "ratings_count": "bigint",
    "released": "string",
    "platforms": "array<struct<platform: struct<id: bigint>>>",
    "genres": "array<struct<id: bigint>>",
}
RATING_FIELDS = ("name", "rating", "ratings_count")
GAME_FIELDS = (*RATING_FIELDS, "released")
LOOKUP_FIELDS = ("name", "slug")

# Maps each record kind to the fields of its typed table. The kind is also the name of its endpoint and tables.
KINDS = {"games": GAME_FIELDS, "genres": LOOKUP_FIELDS, "platforms": LOOKUP_FIELDS}
LOOKUP_KINDS = ("genres", "platforms")

LANDING_ORDER = ["run_at", "page_id", "page_position"]
LATEST_RUN_ORDER = ["run_at desc", "page_id", "page_position"]


def parse_fields(
    df: DataFrame, fields: Sequence[str], readable_col: str | None = None
) -> DataFrame:
    """Parse the integer id (as ``source_id``) and the given fields from ``raw_json``. Other keys are not decoded."""
    return parse_json_records(
        df,
        "raw_json",
        _build_schema(fields),
        {"id": "source_id"},
        readable=readable_col,
    )


def parse_stored_records(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each raw row into ``row_id``, ``ingested_at``, ``source_id``, the given fields and ``readable``.

    ``source_id`` comes from the JSON payload, not from the column written by the loader.
    """
    payload_df = raw_df.selectExpr("id AS row_id", "ingested_at", "raw_json")
    return parse_fields(payload_df, fields, "readable").drop("raw_json")


def deduplicate_by_id(parsed_df: DataFrame) -> DataFrame:
    """Keep the first record per id from :func:`parse_stored_records`, never falling back to later records."""
    return dedupe_first(
        parsed_df.filter("source_id IS NOT NULL"), "source_id", "row_id"
    )


def build_typed_records(parsed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one typed row per id from :func:`parse_stored_records`, with ``source_id`` and the given fields."""
    return to_typed(deduplicate_by_id(parsed_df).select("source_id", *fields))


def to_typed(df: DataFrame) -> DataFrame:
    """Apply the typed layer's rules: fill null names with an empty string and parse ``released`` as a date."""
    columns = df.columns
    df = df.fillna({"name": ""}) if "name" in columns else df
    return parse_iso_dates(df, "released") if "released" in columns else df


def game_platforms(parsed_games: DataFrame) -> DataFrame:
    """Return the distinct ``game_id`` and ``platform_id`` pairs from all records, not just each game's first."""
    games = parsed_games.withColumnRenamed("source_id", "game_id")
    return explode_bridge(games, "game_id", "platforms", "platform.id", "platform_id")


def extract_landed_records(pages: DataFrame, kind: str) -> DataFrame:
    """Explode an endpoint's pages into one row per record, with the page columns, ``raw_json`` and ``source_id``.

    A page with no records produces one row with a null ``page_position``, so that it can be reported.
    """
    parsed_df = parse_pages(filter_any_of(pages, "endpoint", [kind]), "results")
    return parse_fields(explode_records(parsed_df, keep_empty=True), ())


def extract_landed_fields(
    pages: DataFrame, kinds: Sequence[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`extract_landed_records`, but for several endpoints and with ``fields`` instead of ``raw_json``."""
    typed_df = extract_typed_page_records(
        filter_any_of(pages, "endpoint", kinds),
        "results",
        _build_schema(fields),
        keep_empty=True,
    )
    return typed_df.withColumnRenamed("id", "source_id")


def extract_landed_games(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the landed games that have an id, with the given fields and the lineage columns."""
    games = extract_landed_fields(pages, ["games"], fields)
    return games.filter("source_id IS NOT NULL").select(
        "source_id", *fields, *LANDING_ORDER
    )


def _build_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in ("id", *fields))
