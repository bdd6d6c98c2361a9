"""Incremental refresh of shelters with stale listings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from terrace.operators.columns import select_available, union_all
from terrace.operators.joins import count_children
from terrace.operators.loads import MAX_AGE_HOURS, dedupe_first, check_freshness
from terrace.operators.skew import SkewAwareLookup
from terrace.plans.listings.cleaning import (
    LATEST_RECORD_ORDER,
    flatten_listings,
    parse_listings,
)
from terrace.plans.listings.settings import FIELDS
from terrace.runtime import pin, run_concurrently, self_contained
from terrace.sources.crawls import CRAWL_KEYS, RECORD_ORDER, read_with_fallback
from terrace.sources.keyed import KeyedTable
from terrace.sources.loading import SEED, upsert_batch
from terrace.sources.runs import Run
from terrace.sources.warehouse import AppendTable, Warehouse

_KEY = ["shelter_id", "id"]


@self_contained
def refresh_stale_shelters(
    records: DataFrame,
    pages: DataFrame,
    fallback: DataFrame | None,
    warehouse: Warehouse,
    max_age_hours: float = MAX_AGE_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Reload shelters with missing or stale listings from the pages of the run at ``now``.

    ``now`` defaults to the earliest landed run after the last processed run, or to the last processed run if
    there is no later one. The listings table is seeded from ``records``. A shelter keeps its existing rows if
    it is fresh or its reload returns no records. Returns each shelter's age and status before the refresh,
    its ``outcome``, and its ``listings`` count after the refresh.
    """
    table, refresh_log = run_concurrently(
        warehouse.spark,
        lambda: _open_listings(records, warehouse),
        lambda: _open_refresh_log(records, warehouse),
    )
    run = Run.of(now) if now else _get_next_run(pages, Run.latest(refresh_log.loads()))
    run_at = run.at if run else lit(None).cast("timestamp")
    run_pages = pages.filter(col("run_at") == run_at)

    refresh_times = union_all(refresh_log.read(), run_pages.select("shelter_id"))
    freshness = pin(
        check_freshness(
            refresh_times, "shelter_id", "refreshed_at", run_at, max_age_hours
        )
    )
    shelters_to_refresh = SkewAwareLookup(
        freshness.filter("status != 'fresh'").select("shelter_id"), "shelter_id"
    )
    if fallback is None:
        # Use an empty fallback sample so that one unresponsive shelter does not fail the other refreshes.
        fallback = pages.selectExpr("0L AS record_no", "body AS raw_json").limit(0)
    extracted = read_with_fallback(
        shelters_to_refresh.join(run_pages, "left_semi", spread_by="page_no"), fallback
    ).records
    parsed = parse_listings(extracted, FIELDS).filter("id IS NOT NULL")
    reloaded = pin(dedupe_first(parsed, _KEY, RECORD_ORDER).drop(*RECORD_ORDER))

    # Write the log last: if the job stops between the writes, the shelters are still due and a retry reloads them.
    successful_refreshes = reloaded.selectExpr(
        "shelter_id", "source", "run_at AS refreshed_at"
    ).distinct()
    upsert_batch(table, reloaded, _KEY)
    refresh_log.append(
        successful_refreshes,
        run.load if run and run.load not in refresh_log.loads() else "",
    )

    outcomes = freshness.join(successful_refreshes, "shelter_id", "left").selectExpr(
        "shelter_id",
        "age_hours",
        "status",
        "if(status = 'fresh', 'skipped', coalesce(source, 'failed')) AS outcome",
    )
    return count_children(outcomes, table.read(), "shelter_id", "id", "listings")


def _get_next_run(pages: DataFrame, last_processed_run: Run | None) -> Run | None:
    pending_pages = (
        pages.filter(col("run_at") > last_processed_run.at)
        if last_processed_run
        else pages
    )
    earliest_micros = pending_pages.agg(unix_micros(F.min("run_at"))).first()[0]
    return last_processed_run if earliest_micros is None else Run(earliest_micros)


def _open_listings(records: DataFrame, warehouse: Warehouse) -> KeyedTable:
    """Open the listings table, seeding it from the stored records if it is new.

    The table is keyed by shelter and id, and hash-partitioned by shelter.
    """
    flattened = select_available(
        flatten_listings(records), [*CRAWL_KEYS, "record_no", *FIELDS]
    ).filter("id IS NOT NULL")
    latest_records = dedupe_first(flattened, _KEY, LATEST_RECORD_ORDER).selectExpr(
        "* EXCEPT (record_no)", "'stored' AS source"
    )
    table = KeyedTable(
        warehouse,
        "report",
        "shelter_listings",
        latest_records.schema,
        hashed="shelter_id",
    )
    table.update(latest_records, union_all, SEED)
    return table


def _open_refresh_log(records: DataFrame, warehouse: Warehouse) -> AppendTable:
    """Open the log of successful refreshes (source and time), seeding it from the stored records if it is new."""
    seed_entries = records.groupBy("shelter_id").agg(
        expr("'stored' AS source"), expr("max(run_at) AS refreshed_at")
    )
    table = AppendTable(warehouse, "report", "shelter_refreshes", seed_entries.schema)
    table.append(seed_entries, SEED)
    return table
