"""Entry points of the listings workload.

Jobs write their tables to ``warehouse``, which defaults to a scratch warehouse. Dashboard and facet queries
read the serving ``table`` from ``warehouse``, or the latest stored records if no warehouse is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from terrace.functions.documents import is_valid_json_object
from terrace.operators.cleaning import (
    calendar_days_between,
    coerce_numeric,
    parse_timestamps,
)
from terrace.operators.columns import union_labelled
from terrace.operators.filters import ALL
from terrace.operators.loads import MAX_AGE_HOURS
from terrace.operators.measures import facet_values
from terrace.operators.records import (
    MAX_INFERRED_COLUMNS,
    flatten_json,
    parse_json_records,
    raw_envelope,
)
from terrace.plans.listings import dashboard, insights, monitoring, pipeline, provenance
from terrace.plans.listings.cleaning import (
    get_latest_listings,
    flatten_listings,
    reorder_columns,
)
from terrace.plans.listings.refresh import refresh_stale_shelters
from terrace.plans.listings.settings import DEFAULTS, ListingsSettings
from terrace.runtime import self_contained
from terrace.sources.crawls import (
    CRAWL_KEYS,
    number_records,
    read_sample_file,
    read_with_fallback,
)
from terrace.sources.inputs import SCHEMAS, has_input, read_input
from terrace.sources.pages import extract_page_records, extract_typed_page_records
from terrace.sources.warehouse import Warehouse

_ID_AND_NAME_SCHEMA = "id string, attributes struct<name: string>"

# Attributes that feeds send as booleans, numbers or strings, mapped to their numeric output column names.
_NUMERIC_COERCION_COLUMNS = {
    "pictureCount": "picture_count",
    "isSpecialNeeds": "is_special_needs",
    "isKidsOk": "is_kids_ok",
    "isCatsOk": "is_cats_ok",
    "isDogsOk": "is_dogs_ok",
    "isHouseTrained": "is_house_trained",
}


def listings_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    settings: ListingsSettings = DEFAULTS,
) -> DataFrame:
    """Load the landed runs into the serving table, and write the latest run to the raw and cleaned snapshots."""
    warehouse = warehouse or Warehouse.scratch(spark)
    fallback = _read_fallback(spark, data_dir, settings)
    listings = pipeline.listings_pipeline(
        _read_pages(spark, data_dir), fallback, warehouse, settings
    )
    return listings.selectExpr("* EXCEPT (source, run_at)", "source", "run_at")


def listings_extract_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and number each crawl's records up to its first failed page.

    Falls back to the offline sample if the crawl's first page failed.
    """
    extraction = read_with_fallback(
        _read_pages(spark, data_dir), _read_fallback(spark, data_dir)
    )
    parsed = parse_json_records(
        number_records(extraction.records), "raw_json", _ID_AND_NAME_SCHEMA
    )
    return parsed.select(
        *CRAWL_KEYS, "seq", "source", "id", "attributes.name", "raw_json"
    )


def listings_silver_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    settings: ListingsSettings = DEFAULTS,
) -> DataFrame:
    """Flatten each stored run, keep the configured fields and the first record per id, and save it as Parquet."""
    path = (warehouse or Warehouse.scratch(spark)).path("clean", "listing_records")
    return pipeline.save_cleaned_runs(
        _read_records_with_file_schema(spark, data_dir), path, settings
    )


def listings_gold_replace(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the stored runs into a serving table by id, replacing whole rows and serializing arrays as JSON."""
    return pipeline.load_stored_runs(
        _read_records_with_file_schema(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
    )


def listings_refresh_when_stale(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    max_age_hours: float = MAX_AGE_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Reload only the shelters whose listings are missing or stale, keeping the existing rows if a reload fails."""
    inputs = (
        _read_records(spark, data_dir),
        read_input(spark, data_dir, "listing_pages"),
        _read_fallback(spark, data_dir),
    )
    return refresh_stale_shelters(
        *inputs, warehouse or Warehouse.scratch(spark), max_age_hours, now
    )


def listings_data_source(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    settings: ListingsSettings = DEFAULTS,
) -> DataFrame:
    """Load the landed runs and return the source (live or sample) and time of each shelter's last successful load."""
    warehouse = warehouse or Warehouse.scratch(spark)
    pages = _read_pages(spark, data_dir)
    pipeline.listings_pipeline(
        pages, _read_fallback(spark, data_dir, settings), warehouse, settings
    )
    shelters = pages.select("shelter_id").distinct()
    sources = shelters.join(
        provenance.read_stored_sources(warehouse, settings.table), "shelter_id", "full"
    )
    return sources.fillna({"showing_sample": False})


def listings_stored_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = DEFAULTS.table,
) -> DataFrame:
    """Return each shelter's stored source and update time without running a load; empty before the first load."""
    return provenance.read_stored_sources(warehouse or Warehouse.scratch(spark), table)


@self_contained
def listings_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = DEFAULTS.table,
    age_group: str = ALL,
    sex: str = ALL,
    activity_level: str = ALL,
) -> DataFrame:
    """Return KPIs, top breeds, flag rates and age, sex and activity breakdowns for the current listings."""
    selections = dict(zip(dashboard.FACETS, (age_group, sex, activity_level)))
    return dashboard.listings_report(
        _read_listings(spark, data_dir, warehouse, table), selections
    )


def listings_facet_search(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = DEFAULTS.table,
    age_group: str = "Adult",
    sex: str = "Female",
    activity_level: str = ALL,
) -> DataFrame:
    """Return the current listings filtered by age group, sex and activity level."""
    selections = dict(zip(dashboard.FACETS, (age_group, sex, activity_level)))
    return dashboard.select_dashboard_listings(
        _read_listings(spark, data_dir, warehouse, table), selections
    ).selectExpr(
        "id",
        "name",
        "ageGroup AS age_group",
        "sex",
        "activityLevel AS activity_level",
        "breedPrimary AS breed_primary",
    )


def listings_facet_values(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = DEFAULTS.table,
) -> DataFrame:
    """Return the distinct values of each dashboard filter with their sort positions."""
    listings = dashboard.select_dashboard_listings(
        _read_listings(spark, data_dir, warehouse, table)
    )
    return facet_values(listings, dashboard.FACETS).selectExpr(
        "facet", "value", "int(place) AS place"
    )


def listings_facet_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = DEFAULTS.table,
) -> DataFrame:
    """Return the dashboard KPIs for every combination of filter values."""
    cube = dashboard.facet_cube(_read_listings(spark, data_dir, warehouse, table))
    return cube.withColumnsRenamed(
        {"ageGroup": "age_group", "activityLevel": "activity_level"}
    )


@self_contained
def listings_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run counts of crawls by outcome and of records received, dropped, inserted and replaced."""
    return monitoring.audit_runs(
        _read_pages(spark, data_dir),
        _read_fallback(spark, data_dir),
        _read_records(spark, data_dir),
    )


def listings_freshness(
    spark: SparkSession, data_dir: str, *, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Return the age and freshness status of each shelter's feed."""
    return monitoring.feed_freshness(
        read_input(spark, data_dir, "listing_pages"), max_age_hours
    )


def listings_field_drift(
    spark: SparkSession, data_dir: str, *, settings: ListingsSettings = DEFAULTS
) -> DataFrame:
    """Compare each run's fields with the configured fields and classify them as kept, dropped or missing."""
    return monitoring.field_drift(_read_pages(spark, data_dir), settings.fields)


def listings_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, changed or removed between consecutive stored runs."""
    return monitoring.diff_consecutive_runs(_read_records(spark, data_dir))


def listings_flatten_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records into one column per leaf field of their schema."""
    return reorder_columns(
        flatten_listings(_read_records_with_file_schema(spark, data_dir))
    )


def listings_flatten_inferred(
    spark: SparkSession, data_dir: str, *, max_columns: int = MAX_INFERRED_COLUMNS
) -> DataFrame:
    """Flatten the landed records using a schema inferred from all of them, keeping their page metadata."""
    landed_records = extract_page_records(_read_pages(spark, data_dir), "data").select(
        "page_id", "page_position", *CRAWL_KEYS, "raw_json"
    )
    return flatten_json(landed_records, "raw_json", max_columns=max_columns)


def listings_raw_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored record as key, full JSON payload and load time, for archiving across schema changes."""
    return raw_envelope(
        _read_records_with_file_schema(spark, data_dir), "id", col("run_at")
    )


def listings_union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored records, landed records and offline sample into one history, keeping duplicates."""
    sources = {
        "stored": _read_records(spark, data_dir).withColumn(
            "attributes", struct("attributes.name")
        ),
        "pages": extract_typed_page_records(
            _read_pages(spark, data_dir), "data", _ID_AND_NAME_SCHEMA
        ),
    }
    if (fallback := _read_fallback(spark, data_dir)) is not None:
        sources["fallback"] = parse_json_records(
            fallback.filter(is_valid_json_object("raw_json")),
            "raw_json",
            _ID_AND_NAME_SCHEMA,
        )
    return union_labelled(sources, "source").select(
        "source", *CRAWL_KEYS, "record_no", "page_no", "id", "attributes.name"
    )


def listings_update_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current listing's update time and the number of whole days from that update to its run."""
    listings = get_latest_listings(_read_records(spark, data_dir))
    parsed = parse_timestamps(
        listings.selectExpr("id", "run_at", "attributes_updateddate AS updated_at"),
        "updated_at",
    )
    return calendar_days_between(parsed, "updated_at", "run_at", "days_since_update")


def listings_coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the picture count and flags of each landed record to numeric values for aggregation."""
    attributes_ddl = ", ".join(f"{name}: variant" for name in _NUMERIC_COERCION_COLUMNS)
    parsed = extract_typed_page_records(
        _read_pages(spark, data_dir),
        "data",
        f"id string, attributes struct<{attributes_ddl}>",
    )
    raw_values = parsed.select(
        "page_id", "page_position", "id", "attributes.*"
    ).withColumnsRenamed(_NUMERIC_COERCION_COLUMNS)
    return coerce_numeric(raw_values, list(_NUMERIC_COERCION_COLUMNS.values()))


@self_contained
def listings_relisted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify relisted cats by grouping the listing ids that share a picture."""
    return insights.relisted_groups(_read_records(spark, data_dir))


def listings_adoption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current listing's probability of a pending adoption, so shelters can promote the least likely."""
    return insights.adoption_scores(get_latest_listings(_read_records(spark, data_dir)))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_pages", spread=True)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_records")


def _read_records_with_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored records using the files' own schema, for jobs that must detect added or missing fields."""
    return read_input(spark, data_dir, "listing_records", declared=False)


def _read_listings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, table: str
) -> DataFrame:
    """Read the serving table, or derive the same rows from the stored records if no warehouse is given."""
    if warehouse:
        return warehouse.folder("report", table).read()
    return get_latest_listings(_read_records_with_file_schema(spark, data_dir))


def _read_fallback(
    spark: SparkSession, data_dir: str, settings: ListingsSettings = DEFAULTS
) -> DataFrame | None:
    if settings.fallback_path:
        return read_sample_file(spark, settings.fallback_path)
    return (
        read_input(spark, data_dir, "listing_fallback")
        if has_input(spark, data_dir, "listing_fallback")
        else None
    )
