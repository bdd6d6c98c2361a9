"""DuckDB SQL equivalents of the catalog queries, run against views named after the input tables."""

from terrace.plans.duckdb_fragments import (
    elements,
    json_count,
    json_integer,
    json_number,
    json_object,
)

_FIELDS = f"""
    {json_integer("doc", "$.id")} AS source_id, doc ->> '$.name' AS name, doc ->> '$.slug' AS slug,
    {json_number("doc", "$.rating")} AS rating, {json_count("doc", "$.ratings_count")} AS ratings_count,
    doc ->> '$.released' AS released_text
"""

# An ISO week date is valid if it round-trips through parsing and formatting.
_WEEK = "rpad(replace(released_text, '-', ''), 8, '1')"
_RELEASED = rf"""
    CASE
        WHEN released_text LIKE '0000%' THEN NULL
        WHEN regexp_full_match(released_text, '\d{{4}}-\d\d-\d\d') THEN try_strptime(released_text, '%Y-%m-%d')
        WHEN regexp_full_match(released_text, '\d{{8}}') THEN try_strptime(released_text, '%Y%m%d')
        WHEN regexp_full_match(released_text, '\d{{4}}-W\d\d(-\d)?|\d{{4}}W\d\d\d?')
            AND strftime(try_strptime({_WEEK}, '%GW%V%u'), '%GW%V%u') = {_WEEK}
            THEN try_strptime({_WEEK}, '%GW%V%u')
    END::DATE
"""

_INPUT_CTES = f"""
    given AS (
        SELECT 'games' AS kind, * FROM raw_games
        UNION ALL SELECT 'genres', * FROM raw_genres
        UNION ALL SELECT 'platforms', * FROM raw_platforms),
    page AS (
        SELECT page_id, run_at, endpoint AS kind, {json_object("body")} AS body FROM catalog_pages
        WHERE endpoint IN ('games', 'genres', 'platforms')),
    landed AS (SELECT *, {_FIELDS} FROM (SELECT page_id, run_at, kind, {elements("body", "$.results")} FROM page)),
    appended AS (
        SELECT * FROM landed ANTI JOIN given USING (kind, source_id) WHERE source_id IS NOT NULL
        QUALIFY run_at = min(run_at) OVER (PARTITION BY kind, source_id)),
    ingested AS (
        SELECT * FROM given
        UNION ALL
        SELECT kind,
            (SELECT coalesce(max(id), 0) FROM given WHERE given.kind = appended.kind)
                + row_number() OVER (PARTITION BY kind ORDER BY run_at, page_id, page_position),
            source_id, doc::VARCHAR, run_at
        FROM appended)
"""


def _build_layer_ctes(raw_cte: str) -> str:
    """Build the typed and report layer CTEs on top of ``raw_cte``, either ``given`` or ``ingested``."""
    return f"""
    WITH {_INPUT_CTES},
    stored AS (
        SELECT *, {_FIELDS} FROM (SELECT kind, id AS row_id, ingested_at, {json_object("raw_json")} AS doc FROM {raw_cte})),
    entry AS (
        SELECT *, {_RELEASED} AS released FROM stored WHERE source_id IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY kind, source_id)),
    game AS (SELECT * FROM entry WHERE kind = 'games'),
    top_game AS (
        SELECT *, rank() OVER (ORDER BY rating DESC) AS rating_rank FROM game
        WHERE name <> '' AND rating > 0 AND ratings_count > 100),
    bridge AS (
        SELECT DISTINCT game_id, {json_integer("doc", "$.platform.id")} AS platform_id
        FROM (SELECT source_id AS game_id, {elements("stored.doc", "$.platforms")} FROM stored WHERE kind = 'games')
        WHERE game_id IS NOT NULL AND platform_id IS NOT NULL),
    platform AS (
        SELECT source_id, coalesce(name, '') AS name, slug, game_count,
            rank() OVER (ORDER BY game_count DESC) AS popularity_rank
        FROM (SELECT *, (SELECT count(*) FROM bridge WHERE platform_id = source_id) AS game_count FROM entry)
        WHERE kind = 'platforms'),
    complete AS (
        SELECT kind, source_id, name, slug, row_number() OVER (PARTITION BY kind ORDER BY name, source_id) AS name_rank
        FROM entry WHERE kind <> 'games' AND name <> '' AND slug IS NOT NULL),
    latest AS (
        SELECT *, {_RELEASED} AS released FROM landed WHERE kind = 'games' AND source_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY run_at DESC, page_id, page_position) = 1)
    """


LAYER_CTES = _build_layer_ctes("given")

REPORT_RANKINGS = f"""{_build_layer_ctes("ingested")}
SELECT 'top_rated_games' AS report, source_id, name, rating AS score, rating_rank AS place FROM top_game
UNION ALL SELECT 'platform_game_counts', source_id, name, game_count, popularity_rank FROM platform
UNION ALL SELECT rtrim(kind, 's') || '_summary', source_id, name, NULL, name_rank FROM complete
"""

RAW_ROWS_AFTER_INGEST = f"WITH {_INPUT_CTES} SELECT kind AS endpoint, id, source_id, raw_json, ingested_at FROM ingested"

TYPED_GAMES_WITHOUT_LOAD_TIME = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY row_id) AS id, source_id, coalesce(name, '') AS name, rating, ratings_count, released
FROM game
"""

TYPED_LOOKUPS = f"""{LAYER_CTES}
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY row_id) AS id, source_id, coalesce(name, '') AS name, slug
FROM entry WHERE kind <> 'games'
"""

GAME_PLATFORM_PAIRS = f"{LAYER_CTES} SELECT * FROM bridge"

EXPORTED_ROWS = rf"""{LAYER_CTES}
SELECT kind AS dataset, source_id, name, NULL::VARCHAR AS slug, rating, ratings_count,
    if(regexp_full_match(released_text, '\d{{4}}-\d\d-\d\d'), released, NULL) AS released
FROM game
UNION ALL SELECT kind, source_id, name, slug, NULL, NULL, NULL FROM entry WHERE kind <> 'games'
"""

TOP_RATED_GAMES = f"{LAYER_CTES} SELECT source_id, name, rating, ratings_count, released, rating_rank FROM top_game"

LOOKUP_SUMMARIES = f"{LAYER_CTES} SELECT * FROM complete"

PLATFORM_GAME_COUNTS = f"{LAYER_CTES} SELECT * FROM platform"

QUALITY_TEST_RESULTS = f"""{LAYER_CTES},
    result AS (
        SELECT 'raw_' || tested AS subject, unnest(['readable', 'id_not_null', 'name_not_null', 'id_unique']) AS test,
            unnest([
                (SELECT count(*) FROM stored WHERE kind = tested AND doc IS NULL),
                (SELECT count(doc) FROM stored WHERE kind = tested AND source_id IS NULL),
                (SELECT count(doc) FROM stored WHERE kind = tested AND name IS NULL),
                (SELECT count(DISTINCT source_id) FROM stored ANTI JOIN entry USING (kind, row_id) WHERE kind = tested)
            ]) AS failures
        FROM (VALUES ('games'), ('genres'), ('platforms')) kinds(tested)
        UNION ALL SELECT 'top_rated_games', 'id_not_null', count(*) - count(source_id) FROM top_game
        UNION ALL SELECT 'top_rated_games', 'id_unique', count(source_id) - count(DISTINCT source_id) FROM top_game)
SELECT *, failures = 0 AS passed FROM result
"""

LOAD_AUDIT = f"""WITH {_INPUT_CTES},
    pages AS (SELECT run_at, kind, count(*) AS pages, count(*) - count(body) AS bad_pages FROM page GROUP BY ALL),
    seen AS (
        SELECT run_at, kind, count(*) AS n, count(source_id) AS ids, count(DISTINCT source_id) AS different
        FROM landed GROUP BY ALL),
    added AS (SELECT run_at, kind, count(*) AS fresh FROM appended GROUP BY ALL)
SELECT run_at, kind AS endpoint, pages, bad_pages, coalesce(n, 0) AS received, coalesce(n - ids, 0) AS rejected,
    coalesce(ids, 0) - coalesce(fresh, 0) AS skipped, coalesce(fresh, 0) AS inserted,
    coalesce(ids - different, 0) AS duplicates
FROM pages LEFT JOIN seen USING (run_at, kind) LEFT JOIN added USING (run_at, kind)
"""

FIRST_GAMES_PER_RUN = f"""WITH {_INPUT_CTES}
SELECT run_at, row_number() OVER (PARTITION BY run_at ORDER BY page_id, page_position) AS seq,
    page_id, page_position, source_id, name
FROM landed WHERE kind = 'games' QUALIFY seq <= 1000
"""

MISSED_UPDATES = f"""{LAYER_CTES}
SELECT source_id, run_at, game.name AS old_name, latest.name AS new_name, game.rating AS old_rating,
    latest.rating AS new_rating, game.ratings_count AS old_ratings_count, latest.ratings_count AS new_ratings_count
FROM game JOIN latest USING (source_id)
WHERE old_name IS DISTINCT FROM new_name OR old_rating IS DISTINCT FROM new_rating
    OR old_ratings_count IS DISTINCT FROM new_ratings_count
"""

UNLISTED_PLATFORMS = f"""{LAYER_CTES}
SELECT platform_id, count(*) AS games, rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM bridge GROUP BY platform_id QUALIFY platform_id NOT IN (SELECT source_id FROM platform)
"""

DASHBOARD_METRICS = f"""{LAYER_CTES},
    spread AS (SELECT count(*) AS n, coalesce(min(rating), 0) AS low, coalesce(max(rating), 5) AS high FROM top_game)
SELECT 'metrics' AS panel, unnest(range(1, 8))::INT AS place,
    unnest(['games', 'genres', 'platforms', 'min_rating', 'max_rating', 'threshold', 'games_shown']) AS label,
    unnest([
        n, (SELECT count(*) FROM complete WHERE kind = 'genres'),
        (SELECT count(*) FROM complete WHERE kind = 'platforms'), low, high, greatest(low, 4),
        (SELECT count(*) FROM top_game WHERE rating >= greatest(low, 4))
    ]) AS value
FROM spread
UNION ALL
SELECT 'platforms', (row_number() OVER (ORDER BY game_count DESC, source_id))::INT AS place, name, game_count
FROM platform QUALIFY place <= 15
"""

GAMES_AFTER_UPSERTS = f"""{LAYER_CTES},
    arrival AS (
        SELECT source_id, min((run_at, page_id, page_position)) AS seen FROM landed ANTI JOIN game USING (source_id)
        WHERE kind = 'games' AND source_id IS NOT NULL GROUP BY ALL),
    numbered AS (
        SELECT row_id AS id, source_id FROM game
        UNION ALL
        SELECT (SELECT coalesce(max(row_id), 0) FROM game) + row_number() OVER (ORDER BY seen), source_id FROM arrival),
    newest AS (
        SELECT source_id, name, rating, ratings_count, released, run_at AS updated_at FROM latest
        UNION ALL
        SELECT source_id, name, rating, ratings_count, released, ingested_at
        FROM game ANTI JOIN latest USING (source_id))
SELECT * REPLACE (coalesce(name, '') AS name) FROM numbered JOIN newest USING (source_id)
"""

GAMES_ABOVE_THRESHOLD = f"""{LAYER_CTES}
SELECT source_id, name, rating, ratings_count, rating_rank, greatest(4, min(rating) OVER ()) AS threshold
FROM top_game QUALIFY rating >= threshold
"""

RATING_HISTOGRAM = f"""{LAYER_CTES},
    spread AS (SELECT coalesce(min(rating), 0) AS low, coalesce(max(rating), 5) AS high FROM top_game),
    bins AS (SELECT *, unnest(range(1, 21))::INT AS bin FROM spread)
SELECT bin, low + (bin - 1) * (high - low) / 20 AS bin_from, low + bin * (high - low) / 20 AS bin_to,
    (SELECT count(*) FROM top_game
     WHERE bin = if(high = low, 1, least(20, 1 + floor(20 * (rating - low) / (high - low))))) AS games
FROM bins
"""

ALPHABETICAL_INDEX = f"""{LAYER_CTES}
SELECT source_id, name, row_number() OVER (ORDER BY name, source_id) AS name_rank FROM game WHERE name <> ''
"""

RANKED_PAGE = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY rating DESC, source_id) AS place, source_id, name, rating, ratings_count
FROM top_game QUALIFY place BETWEEN 21 AND 30
"""

GENRE_RATINGS = f"""{LAYER_CTES},
    membership AS (
        SELECT DISTINCT source_id, {json_integer("doc", "$.id")} AS genre_id
        FROM (SELECT source_id, {elements("game.doc", "$.genres")} FROM game)),
    genre AS (SELECT source_id AS genre_id, coalesce(name, '') AS name FROM entry WHERE kind = 'genres')
SELECT genre_id, genre.name, count(game.source_id) AS games, count(top_game.source_id) AS top_games,
    coalesce(sum(game.ratings_count), 0)::BIGINT AS votes, avg(top_game.rating) AS mean_rating,
    rank() OVER (ORDER BY count(game.source_id) DESC) AS popularity_rank
FROM genre LEFT JOIN membership USING (genre_id) LEFT JOIN game USING (source_id) LEFT JOIN top_game USING (source_id)
GROUP BY genre_id, genre.name
"""

BEST_GAMES_PER_PLATFORM = f"""{LAYER_CTES}
SELECT platform_id, (row_number() OVER (PARTITION BY platform_id ORDER BY rating DESC, source_id))::INT AS place,
    source_id, name, rating, ratings_count
FROM top_game JOIN bridge ON game_id = source_id QUALIFY place <= 15
"""

RELEASE_YEAR_SHARES = f"""{LAYER_CTES},
    releases AS (
        SELECT year(released)::INT AS release_year, platform_id, count(*) AS games
        FROM game JOIN bridge ON game_id = source_id WHERE released IS NOT NULL GROUP BY ALL)
SELECT *, 100 * games / sum(games) OVER (PARTITION BY release_year) AS percentage FROM releases
"""

PLATFORM_OVERLAP = f"""{LAYER_CTES},
    shared AS (
        SELECT a.platform_id, b.platform_id AS other_platform_id, count(*) AS n
        FROM bridge a JOIN bridge b USING (game_id) GROUP BY ALL),
    grid AS (
        SELECT source_id AS platform_id, unnest((SELECT list(source_id) FROM platform)) AS other_platform_id,
            game_count AS games
        FROM platform)
SELECT grid.*, coalesce(n, 0) AS shared_games, 100 * coalesce(n, 0) / nullif(games, 0) AS percentage
FROM grid LEFT JOIN shared USING (platform_id, other_platform_id) WHERE platform_id <> other_platform_id
"""

GAME_VERSIONS = f"""{_build_layer_ctes("given")},
sighting AS (
    SELECT *, {{'name': name, 'rating': rating, 'votes': ratings_count}} AS content FROM (
        SELECT source_id, name, rating, ratings_count, ingested_at AS seen_at, [0, row_id, 0] AS place
        FROM stored WHERE kind = 'games'
        UNION ALL
        SELECT source_id, name, rating, ratings_count, run_at, [1, page_id, page_position]
        FROM landed WHERE kind = 'games')
    WHERE source_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_id, seen_at ORDER BY place) = 1),
change AS (
    SELECT * FROM sighting QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY source_id ORDER BY seen_at))
SELECT source_id, (row_number() OVER in_time)::INT AS version, name, rating, ratings_count, seen_at AS valid_from,
    lead(seen_at) OVER in_time AS valid_to
FROM change WINDOW in_time AS (PARTITION BY source_id ORDER BY seen_at)
"""
