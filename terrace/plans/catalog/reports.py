"""The report (gold) layer: ranked tables that are fully rebuilt from the typed tables."""

from pyspark.sql import Column, DataFrame

from terrace.operators.filters import (
    filter_complete,
    filter_reliable,
    is_complete,
    is_reliable,
)
from terrace.operators.joins import count_children
from terrace.operators.ranking import global_rank, global_row_number
from terrace.plans.catalog.records import GAME_FIELDS, LOOKUP_FIELDS

SUMMARY_REPORTS = {"genres": "genre_summary", "platforms": "platform_summary"}


def is_top_game() -> Column:
    """Return the filter predicate equivalent to :func:`top_games`."""
    return is_complete("name") & is_reliable("rating", "ratings_count")


def top_games(games: DataFrame) -> DataFrame:
    """Filter to games that have a name and a rating with enough votes to be reliable."""
    return filter_reliable(filter_complete(games, "name"), "rating", "ratings_count")


def top_rated(games: DataFrame) -> DataFrame:
    """Return all :func:`top_games` with their ``rating_rank``; ties share a rank and leave gaps."""
    fields = [name for name in GAME_FIELDS if name in games.columns]
    return global_rank(
        top_games(games).select("source_id", *fields), "rating desc", "rating_rank"
    )


def dimension_summary(dim_df: DataFrame, rank_col: str = "name_rank") -> DataFrame:
    """Return the genres or platforms that have a name and a slug, numbered in name order."""
    complete_df = filter_complete(dim_df, "name", "slug").select(
        "source_id", *LOOKUP_FIELDS
    )
    return global_row_number(complete_df, ["name", "source_id"], rank_col)


def game_counts(platforms: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return every platform with its ``game_count``. Bridge rows that reference unknown platforms are ignored."""
    links = bridge.withColumnRenamed("platform_id", "source_id")
    return count_children(
        platforms.select("source_id", *LOOKUP_FIELDS),
        links,
        "source_id",
        "game_id",
        "game_count",
    )


def dimension_popularity(dim_df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return :func:`game_counts` with a ``popularity_rank``. Platforms without a name are also ranked."""
    return global_rank(
        game_counts(dim_df, bridge), "game_count desc", "popularity_rank"
    )
