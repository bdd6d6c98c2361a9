"""DuckDB reference queries for each stream's output after all input is processed, over views of the input tables."""

from terrace.plans.catalog.duckdb_sql import LAYER_CTES
from terrace.plans.flows.duckdb_sql import FLOW_CTES
from terrace.plans.listings.duckdb_sql import STORED, STORED_ATTRIBUTES

APPENDED_GAMES = f"""{LAYER_CTES}
SELECT page_id, page_position, source_id, doc::VARCHAR AS raw_json, run_at AS ingested_at FROM appended
WHERE kind = 'games'
"""

LATEST_GAMES = f"""{LAYER_CTES}
SELECT source_id, coalesce(name, '') AS name, rating, ratings_count, released, run_at AS updated_at FROM latest
"""

LATEST_LISTINGS = (
    f"WITH {STORED} SELECT id, run_at, record_no, {STORED_ATTRIBUTES} FROM listing"
)

DISTINCT_SCAN_MATRIX = f"""WITH {FLOW_CTES}
SELECT origin, destination, count(DISTINCT scan_id) AS trips FROM grid LEFT JOIN trip USING (origin, destination)
GROUP BY ALL
"""

HOURLY_MOVEMENTS = f"""WITH {FLOW_CTES},
    side AS (
        SELECT origin AS zone_code, started_at AS moment, true AS leaves FROM trip
        UNION ALL SELECT destination, ended_at, false FROM trip)
SELECT zone_code, timezone('UTC', date_trunc('hour', timezone('UTC', moment))) AS hour_start,
    count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
FROM side WHERE moment IS NOT NULL GROUP BY ALL
"""
