"""DuckDB SQL for the overview, run against views named after the input tables."""

from terrace.plans.catalog.duckdb_sql import LAYER_CTES
from terrace.plans.flows.duckdb_sql import FLOW_CTES

LAYER_ROW_COUNTS = f"""{LAYER_CTES}, {FLOW_CTES}
SELECT 'catalog' AS workload, 'raw' AS layer, count(*) AS row_count FROM raw_games
UNION ALL SELECT 'catalog', 'clean', count(*) FROM game
UNION ALL SELECT 'catalog', 'report', count(*) FROM top_game
UNION ALL SELECT 'listings', 'raw', count(*) FROM listing_records
UNION ALL SELECT 'listings', 'clean', count(*) FROM (SELECT DISTINCT run_at, id FROM listing_records)
UNION ALL SELECT 'listings', 'report', count(DISTINCT id) FROM listing_records
UNION ALL SELECT 'trips', 'raw', count(*) FROM trips
UNION ALL SELECT 'trips', 'clean', count(*) FROM trips WHERE origin <> destination
UNION ALL SELECT 'trips', 'report', count(*) FROM trip
"""
