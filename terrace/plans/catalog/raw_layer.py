"""The raw (bronze) layer: full records, appended once per key and never updated."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from terrace.operators.columns import union_labelled
from terrace.operators.joins import densify
from terrace.operators.loads import audit_load
from terrace.plans.catalog.records import (
    LANDING_ORDER,
    extract_landed_fields,
    extract_landed_records,
)
from terrace.runtime import pin, scratch_scope, stage
from terrace.sources.inputs import SCHEMAS
from terrace.sources.loading import SEED, insert_new_keys
from terrace.sources.warehouse import AppendTable, Warehouse

log = logging.getLogger(__name__)

# The last three columns track each record's lineage. They are null for rows seeded from a previous store.
RAW_SCHEMA = (
    f"{SCHEMAS['raw_games']}, run_at timestamp, page_id bigint, page_position int"
)


class IngestReport(NamedTuple):
    """Ingestion metrics for the new pages of one endpoint."""

    unreadable_pages: int
    without_id: int
    inserted: int
    skipped: int


def open_raw_table(
    warehouse: Warehouse, kind: str, seed_df: DataFrame | None = None
) -> AppendTable:
    """Open the raw table for a record kind, seeding it with ``seed_df`` when it is first created."""
    table = AppendTable(warehouse, "raw", kind, RAW_SCHEMA)
    if seed_df is not None and not table.current():
        table.append(seed_df.to(table.schema), SEED)
    return table


def to_raw_rows(landed_df: DataFrame) -> DataFrame:
    """Project the landed records that have an id onto the raw table's columns, excluding the row id."""
    valid_df = landed_df.filter("source_id IS NOT NULL")
    return valid_df.selectExpr(
        "source_id", "raw_json", "run_at AS ingested_at", *LANDING_ORDER
    )


@scratch_scope()
def ingest_pages(pages: DataFrame, kind: str, table: AppendTable) -> IngestReport:
    """Append the records from an endpoint's pages, skipping those whose id was stored before their run.

    All pending runs are loaded in a single write, with the same result as loading them sequentially. Pages that
    already produced rows are not parsed again, and the rest of a partially landed run can be loaded later.
    """
    if any(version.load != SEED for version in table.current()):
        page_keys = ["run_at", "page_id"]
        pages = pages.join(
            table.read().select(*page_keys).distinct(), page_keys, "left_anti"
        )
    landed_df, counts = stage(
        extract_landed_records(pages, kind),
        unreadable=expr("count_if(NOT readable)"),
        received=count("page_position"),
        with_id=count("source_id"),
    )
    raw_df = to_raw_rows(landed_df)
    inserted = (
        insert_new_keys(table, raw_df, "source_id", LANDING_ORDER, run="run_at")
        if counts["with_id"]
        else 0
    )
    report = IngestReport(
        counts["unreadable"],
        counts["received"] - counts["with_id"],
        inserted,
        counts["with_id"] - inserted,
    )
    log.log(
        (
            logging.WARNING
            if report.unreadable_pages or report.without_id
            else logging.INFO
        ),
        "%s: %s",
        kind,
        report,
    )
    return report


def audit_loads(pages: DataFrame, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records that loading the pages would receive, reject, skip and insert, per run and endpoint."""
    load_keys = ["run_at", "endpoint"]
    landed_df = pin(
        extract_landed_fields(pages, list(raw_dfs)).select(
            *load_keys, "readable", "page_position", "source_id"
        )
    )
    audit_df = audit_load(
        union_labelled(raw_dfs, "endpoint"),
        landed_df.filter("page_position > 0"),
        "source_id",
        "endpoint",
    )
    record_counts = audit_df.selectExpr(
        *load_keys,
        "received",
        "without_key AS rejected",
        "known_rows AS skipped",
        "new_rows AS inserted",
        "duplicates",
    )
    page_counts = (
        landed_df.filter("coalesce(page_position, 1) = 1")
        .groupBy(*load_keys)
        .agg(expr("count(*) AS pages"), expr("count_if(NOT readable) AS bad_pages"))
    )
    return densify(record_counts, page_counts, load_keys)
