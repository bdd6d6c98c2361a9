"""Map each entry point whose full result can be expressed in SQL to its reference query."""

from terrace.plans.care import duckdb_sql as care_sql
from terrace.plans.care import queries as care
from terrace.plans.catalog import duckdb_sql as catalog_sql
from terrace.plans.catalog import queries as catalog
from terrace.plans.flows import duckdb_sql as flows_sql
from terrace.plans.flows import queries as flows
from terrace.plans.listings import duckdb_sql as listings_sql
from terrace.plans.listings import queries as listings
from terrace.plans.overview import duckdb_sql as overview_sql
from terrace.plans.overview import queries as overview
from terrace.streaming import duckdb_sql as streams_sql
from terrace.streaming import queries as streams


def catalog_silver_games(spark, data_dir):
    """Return the silver games without the load timestamp, which the reference SQL cannot reproduce."""
    return catalog.catalog_silver_games(spark, data_dir).drop("updated_at")


SQL_CASES = {
    catalog.catalog_end_to_end: catalog_sql.REPORT_RANKINGS,
    catalog.catalog_bronze_ingest: catalog_sql.RAW_ROWS_AFTER_INGEST,
    catalog_silver_games: catalog_sql.TYPED_GAMES_WITHOUT_LOAD_TIME,
    catalog.catalog_silver_lookups: catalog_sql.TYPED_LOOKUPS,
    catalog.catalog_game_platform_bridge: catalog_sql.GAME_PLATFORM_PAIRS,
    catalog.catalog_top_rated_games: catalog_sql.TOP_RATED_GAMES,
    catalog.catalog_lookup_summaries: catalog_sql.LOOKUP_SUMMARIES,
    catalog.catalog_platform_game_counts: catalog_sql.PLATFORM_GAME_COUNTS,
    catalog.catalog_quality_tests: catalog_sql.QUALITY_TEST_RESULTS,
    catalog.catalog_load_audit: catalog_sql.LOAD_AUDIT,
    catalog.catalog_capped_read: catalog_sql.FIRST_GAMES_PER_RUN,
    catalog.catalog_missed_updates: catalog_sql.MISSED_UPDATES,
    catalog.catalog_unlisted_platforms: catalog_sql.UNLISTED_PLATFORMS,
    catalog.catalog_dashboard: catalog_sql.DASHBOARD_METRICS,
    catalog.games_version_history: catalog_sql.GAME_VERSIONS,
    catalog.games_upsert_changes: catalog_sql.GAMES_AFTER_UPSERTS,
    catalog.games_above_rating_threshold: catalog_sql.GAMES_ABOVE_THRESHOLD,
    catalog.games_rating_histogram: catalog_sql.RATING_HISTOGRAM,
    catalog.games_alphabetical_index: catalog_sql.ALPHABETICAL_INDEX,
    catalog.games_ranked_page: catalog_sql.RANKED_PAGE,
    catalog.genre_rating_summary: catalog_sql.GENRE_RATINGS,
    catalog.platform_top_games: catalog_sql.BEST_GAMES_PER_PLATFORM,
    catalog.platform_release_year_share: catalog_sql.RELEASE_YEAR_SHARES,
    catalog.platform_overlap_matrix: catalog_sql.PLATFORM_OVERLAP,
    listings.listings_end_to_end: listings_sql.SERVED_FROM_PAGES,
    listings.listings_extract_with_fallback: listings_sql.EXTRACTED_RECORDS,
    listings.listings_silver_clean: listings_sql.CLEANED_RUNS,
    listings.listings_gold_replace: listings_sql.SERVED_FROM_RECORDS,
    listings.listings_refresh_when_stale: listings_sql.REFRESH_OUTCOMES,
    listings.listings_data_source: listings_sql.DATA_SOURCES,
    listings.listings_dashboard: listings_sql.DASHBOARD_FIGURES,
    listings.listings_facet_search: listings_sql.ADULT_FEMALES,
    listings.listings_facet_values: listings_sql.FACET_VALUES,
    listings.listings_facet_cube: listings_sql.FACET_CUBE,
    listings.listings_run_audit: listings_sql.RUN_AUDIT,
    listings.listings_freshness: listings_sql.FEED_FRESHNESS,
    listings.listings_field_drift: listings_sql.FIELD_DRIFT,
    listings.listings_run_changes: listings_sql.RUN_CHANGES,
    listings.listings_flatten_all: listings_sql.FLAT_RECORDS,
    listings.listings_union_history: listings_sql.HISTORY,
    listings.listings_update_age: listings_sql.UPDATE_AGES,
    listings.listings_coerce_numbers: listings_sql.COERCED_NUMBERS,
    listings.listings_relisted_groups: listings_sql.RELISTED_GROUPS,
    flows.od_matrix_long: flows_sql.MATRIX_CELLS,
    flows.od_matrix_end_to_end: flows_sql.MATRIX_CELLS,
    flows.od_matrix_validated: flows_sql.VALIDATED_MATRIX,
    flows.od_daily_incremental: flows_sql.DAILY_COUNTS,
    flows.od_flow_counts: flows_sql.RANKED_FLOWS,
    flows.od_district_matrix_wide: flows_sql.DISTRICT_MATRIX,
    flows.od_normalized: flows_sql.NORMALIZED_MATRIX,
    flows.od_by_time_of_day: flows_sql.MATRIX_BY_TIME_OF_DAY,
    flows.od_zone_balance: flows_sql.ZONE_BALANCE,
    flows.od_flow_map_lines: flows_sql.FLOW_MAP_LINES,
    flows.od_travel_areas: flows_sql.TRAVEL_AREAS,
    flows.od_heavy_pairs_approx: flows_sql.CORRIDORS,
    flows.trips_infer_destinations: flows_sql.INFERRED_DESTINATIONS,
    flows.trips_validation: flows_sql.SCAN_STATUSES,
    flows.trips_upload_delays: flows_sql.UPLOAD_DELAYS,
    care.care_clean_header: care_sql.CLEAN_HEADER,
    care.care_clean_episodes: care_sql.CLEAN_EPISODES,
    care.care_missing_durations: care_sql.ABSENCE_DURATIONS,
    care.care_value_errors: care_sql.VALUE_ERRORS,
    care.care_duplicate_keys: care_sql.DUPLICATE_KEYS,
    care.care_children_without_header: care_sql.CHILDREN_WITHOUT_HEADER,
    care.care_episode_breaks: care_sql.EPISODE_BREAKS,
    care.care_ethnicity_not_stated: care_sql.ETHNICITY_NOT_STATED,
    care.care_children_missing_flag: care_sql.CHILDREN_MISSING_FLAGS,
    care.care_mother_share: care_sql.MOTHER_SHARES,
    care.care_authority_measures: care_sql.AUTHORITY_MEASURES,
    care.care_missing_by_age: care_sql.MISSING_BY_AGE,
    care.care_missing_with_placement: care_sql.ABSENCES_WITH_PLACEMENT,
    care.care_placement_moves: care_sql.PLACEMENT_MOVES,
    care.care_year_end_census: care_sql.YEAR_END_CENSUS,
    overview.layer_row_counts: overview_sql.LAYER_ROW_COUNTS,
    streams.stream_catalog_append_new_keys: streams_sql.APPENDED_GAMES,
    streams.stream_games_upsert: streams_sql.LATEST_GAMES,
    streams.stream_listings_replace: streams_sql.LATEST_LISTINGS,
    streams.stream_od_matrix: streams_sql.DISTINCT_SCAN_MATRIX,
    streams.stream_zone_hourly_trips: streams_sql.HOURLY_MOVEMENTS,
}
