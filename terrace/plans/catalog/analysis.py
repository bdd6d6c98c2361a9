"""Views of the catalog for dashboards and analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    explode,
    expr,
    lit,
    when,
)

from terrace.functions.values import percentage
from terrace.operators.columns import union_labelled
from terrace.operators.filters import SCORE_FLOOR, filter_at_least, filter_complete
from terrace.operators.joins import densify, pair_grid
from terrace.operators.loads import dedupe_first
from terrace.operators.measures import share_within, table_counts, value_range
from terrace.operators.ranking import global_rank, rank_by_count, top_k, top_k_per_group
from terrace.operators.skew import SkewAwareLookup
from terrace.plans.catalog import records
from terrace.plans.catalog.records import (
    RATING_FIELDS,
    deduplicate_by_id,
    parse_stored_records,
)
from terrace.plans.catalog.reports import game_counts, is_top_game, top_games
from terrace.runtime import pin

# Dashboard summary metrics, in display order.
METRICS = [
    "games",
    "genres",
    "platforms",
    "min_rating",
    "max_rating",
    "threshold",
    "games_shown",
]


def build_dashboard(
    games: DataFrame,
    bridge: DataFrame,
    genres: DataFrame,
    platforms: DataFrame,
    top_n: int = 15,
) -> DataFrame:
    """Return summary metrics and the most popular platforms as ``panel``, ``place``, ``label`` and ``value``."""
    ratings = pin(top_games(games).select("rating"))
    counts = table_counts(
        {
            "games": ratings,
            "genres": filter_complete(genres, "name", "slug"),
            "platforms": filter_complete(platforms, "name", "slug"),
            "games_shown": filter_at_least(ratings, "rating"),
        }
    )
    rating_stats = value_range(ratings, "rating").selectExpr(
        "low AS min_rating",
        "high AS max_rating",
        f"greatest(low, {SCORE_FLOOR}D) AS threshold",
    )
    metrics = rating_stats.unpivot([], None, "label", "value").union(counts)
    top_platforms = top_k(
        game_counts(platforms, bridge), "game_count", top_n, "source_id"
    )
    panels = {
        "metrics": metrics.withColumn(
            "place", array_position(lit(METRICS), col("label"))
        ),
        "platforms": top_platforms.selectExpr(
            "place", "name AS label", "game_count AS value"
        ),
    }
    return union_labelled(panels, "panel").selectExpr(
        "panel", "int(place) AS place", "label", "value"
    )


def genre_ratings(raw_games: DataFrame, genres: DataFrame) -> DataFrame:
    """Return game, top-game and vote counts and the mean top-game rating per listed genre, ranked by game count."""
    games = deduplicate_by_id(
        parse_stored_records(raw_games, (*RATING_FIELDS, "genres"))
    )
    game_genres = games.select(
        explode(array_distinct("genres.id")).alias("genre_id"),
        "ratings_count",
        when(is_top_game(), col("rating")).alias("top_rating"),
    )
    genre_stats = game_genres.groupBy("genre_id").agg(
        expr("count(*) AS games"),
        expr("count(top_rating) AS top_games"),
        expr("sum(ratings_count) AS votes"),
        expr("avg(top_rating) AS mean_rating"),
    )
    joined = genres.selectExpr("source_id AS genre_id", "name").join(
        genre_stats, "genre_id", "left"
    )
    return global_rank(
        joined.fillna(0, ["games", "top_games", "votes"]),
        "games desc",
        "popularity_rank",
    )


def best_per_platform(
    games: DataFrame, bridge: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` highest-rated top games per platform, with their rank as ``place``."""
    candidates = _join_platform_bridge(top_games(games), bridge)
    ranked = top_k_per_group(
        candidates, "platform_id", ["rating desc", "source_id"], top_n
    )
    return ranked.selectExpr(
        "platform_id", "int(place) AS place", "source_id", *RATING_FIELDS
    )


def release_year_shares(games: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count games per release year and platform, with their percentage of that year's game-platform pairs."""
    release_years = games.selectExpr("source_id", "year(released) AS year")
    shares = share_within(
        _join_platform_bridge(release_years, bridge), "year", "platform_id", "releases"
    )
    return shares.selectExpr(
        "period AS release_year", "value AS platform_id", "count AS games", "percentage"
    )


def platform_overlap(bridge: DataFrame, platforms: DataFrame) -> DataFrame:
    """For each ordered pair of distinct platforms, count the games on the first platform and the games on both.

    Games are pre-aggregated by platform set, so pairs are exploded once per distinct set rather than
    once per game. Set size is bounded by the size of the platform lookup table.
    """
    platform_lookup = SkewAwareLookup(
        platforms.selectExpr("source_id AS platform_id"), "platform_id"
    )
    matched_bridge = platform_lookup.join(bridge, "left_semi", spread_by="game_id")
    platform_sets = matched_bridge.groupBy("game_id").agg(
        expr("sort_array(collect_set(platform_id)) AS members")
    )
    pair_counts = pin(
        platform_sets.groupBy("members")
        .count()
        .withColumn("platform_id", explode("members"))
        .withColumn("other_platform_id", explode("members"))
        .groupBy("platform_id", "other_platform_id")
        .agg(F.sum("count").alias("shared_games"))
    )
    keys = ["platform_id", "other_platform_id"]
    totals = pair_counts.filter("platform_id = other_platform_id").selectExpr(
        "platform_id", "shared_games AS games"
    )
    grid = pair_grid(platform_lookup.table, *keys).filter(
        "platform_id != other_platform_id"
    )
    overlap_matrix = densify(pair_counts, densify(totals, grid, "platform_id"), keys)
    return overlap_matrix.withColumn(
        "percentage", percentage(col("shared_games"), col("games"))
    )


def find_unlisted_platforms(bridge: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return platform ids in ``bridge`` but not in ``platforms``, with their game count and rank among all ids."""
    ranked = rank_by_count(bridge, "platform_id", "game_id")
    unlisted = ranked.join(
        platforms.selectExpr("source_id AS platform_id"), "platform_id", "left_anti"
    )
    return unlisted.selectExpr(
        "platform_id", "count AS games", "rank AS popularity_rank"
    )


def find_missed_updates(raw_games: DataFrame, pages: DataFrame) -> DataFrame:
    """Return old and new values for stored games whose name, rating or vote count differs in their latest run."""
    values_expr = f"struct({', '.join(RATING_FIELDS)})"
    old = deduplicate_by_id(parse_stored_records(raw_games, RATING_FIELDS)).selectExpr(
        "source_id", f"{values_expr} AS old"
    )
    latest = dedupe_first(
        records.extract_landed_games(pages, RATING_FIELDS),
        "source_id",
        records.LATEST_RUN_ORDER,
    )
    changed = (
        latest.selectExpr("source_id", "run_at", f"{values_expr} AS new")
        .join(old, "source_id")
        .filter("old != new")
    )
    diff_columns = [
        f"{side}.{field} AS {side}_{field}"
        for field in RATING_FIELDS
        for side in ("old", "new")
    ]
    return changed.selectExpr("source_id", "run_at", *diff_columns)


def _join_platform_bridge(games: DataFrame, bridge: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores rows added by explode, so auto-broadcast is unsafe.
    return games.join(
        bridge.withColumnRenamed("game_id", "source_id").hint("merge"), "source_id"
    )
