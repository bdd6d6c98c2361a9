"""The end-to-end listings pipeline, plus standalone jobs that build each layer from stored records."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros
from pyspark.sql.types import StructType

from terrace.errors import DataQualityError
from terrace.functions.names import quoted
from terrace.operators.columns import select_available, serialize_nested, union_all
from terrace.operators.loads import dedupe_first
from terrace.operators.skew import SkewAwareLookup
from terrace.plans.listings import provenance
from terrace.plans.listings.cleaning import (
    LATEST_RECORD_ORDER,
    clean_listings,
    get_declared_columns,
    flatten_listings,
    parse_listings,
)
from terrace.plans.listings.settings import DEFAULTS, FIELDS, ListingsSettings
from terrace.runtime import run_concurrently, scratch_scope, staged
from terrace.sources.crawls import (
    RECORD_ORDER,
    ExtractionResult,
    find_superseded_records,
    read_with_fallback,
)
from terrace.sources.files import JSON_LINES, json_snapshot
from terrace.sources.keyed import KeyedTable, MergingTable
from terrace.sources.runs import PendingRuns, Run, iter_runs, compute_run_states
from terrace.sources.versions import VersionedFolder
from terrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Array fields that are serialized as JSON strings in the serving table built from stored records.
LIST_FIELDS = ("attributes_qualities", "relationships_carers_data")

_WITHIN_RUN_ORDER = ["shelter_id", *RECORD_ORDER]
_LATEST_RUN_ORDER = ["run_at desc", *_WITHIN_RUN_ORDER]
_LINEAGE_SCHEMA = "source string, run_at timestamp, shelter_id bigint, page_no int, page_position bigint"


@scratch_scope()
def listings_pipeline(
    pages: DataFrame,
    fallback: DataFrame | None,
    warehouse: Warehouse,
    settings: ListingsSettings = DEFAULTS,
) -> DataFrame:
    """Incrementally load landed pages into the serving table and return the table.

    All pending runs (new, late-arriving or with additional pages) are merged in a single write. Each id keeps
    the first record of its latest run, so the result does not depend on batching or arrival order. The latest
    non-empty run overwrites the raw and cleaned snapshots. Runs are marked as loaded only after all writes
    succeed, so a restart retries an interrupted load.
    """
    schema = StructType(
        [*StructType.fromDDL(_LINEAGE_SCHEMA), *get_declared_columns(settings.fields)]
    )
    table = KeyedTable(warehouse, "report", settings.table, schema, hashed="id")
    if pending := PendingRuns(pages, "page_id", warehouse, settings.table):
        records, crawls = read_with_fallback(pending.rows, fallback)
        with staged(records, newest=unix_micros(F.max("run_at"))) as (
            landed_records,
            metrics,
        ):
            if not metrics["rows"] and not table.history():
                log.warning("the landed runs gave no records; nothing is written")
                return table.read().drop(*_WITHIN_RUN_ORDER)
            _reconcile_superseded_rows(
                table,
                crawls,
                lambda: _to_serving_rows(
                    read_with_fallback(pages, fallback).records, settings
                ),
            )
            serving_table = MergingTable.of_first_rows(table, "id", _LATEST_RUN_ORDER)
            snapshot_writes = (
                _build_snapshot_writes(
                    landed_records, Run(metrics["newest"]), warehouse, settings
                )
                if metrics["rows"]
                else []
            )
            run_concurrently(
                warehouse.spark,
                lambda: serving_table.merge(_to_serving_rows(landed_records, settings)),
                *snapshot_writes,
            )
            provenance.record_crawls(
                ExtractionResult(landed_records, crawls), warehouse, settings.table
            )
        pending.mark_loaded()
    return table.read().drop(*_WITHIN_RUN_ORDER)


def snapshot_runs(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the raw JSON snapshot with each run that is new or has additional records, oldest first.

    Returns the final snapshot. It always holds the latest run, so a run that arrives after a newer one is skipped.
    """
    snapshot = VersionedFolder(records.sparkSession, path, records.schema, JSON_LINES)
    latest_loaded_run = Run.latest(snapshot.loads())
    for run, load_id in iter_runs(
        compute_run_states(
            (
                records.filter(col("run_at") >= latest_loaded_run.at)
                if latest_loaded_run
                else records
            ),
            "record_no",
        )
    ):
        snapshot.replace(records.filter(col("run_at") == run.at), load_id)
    return snapshot.read()


def save_cleaned_runs(
    records: DataFrame, path: str, settings: ListingsSettings = DEFAULTS
) -> DataFrame:
    """Clean each stored run independently, overwrite its partition, and return the output of all runs."""
    cleaned = clean_listings(
        flatten_listings(records), settings, ["record_no", "run_at"], "record_no"
    )
    folder = VersionedFolder(records.sparkSession, path, cleaned.schema)
    written_count = folder.replace_partitions(cleaned, unix_micros("run_at"))["rows"]
    log.info(
        "kept %d listing records and dropped %d duplicates",
        written_count,
        records.count() - written_count,
    )
    return folder.read()


@scratch_scope()
def load_stored_runs(
    records: DataFrame, warehouse: Warehouse, name: str = "stored_listings"
) -> DataFrame:
    """Upsert pending runs of stored records into a serving table by id and return the table.

    A run is pending if it is new, arrived late or has additional records. Each id keeps the first record
    of its latest run, regardless of batching or arrival order.
    """
    flattened = select_available(
        flatten_listings(records), ["run_at", "record_no", *FIELDS, *LIST_FIELDS]
    )
    if "id" not in flattened.columns:
        raise DataQualityError(
            "cannot replace listings by key: the records have no column id"
        )
    serving_rows = serialize_nested(flattened.selectExpr("id", "* EXCEPT (id)"))
    table = KeyedTable(warehouse, "report", name, serving_rows.schema, hashed="id")
    if pending := PendingRuns(serving_rows, "record_no", warehouse, name):
        MergingTable.of_first_rows(table, "id", LATEST_RECORD_ORDER).merge(
            pending.rows.filter("id IS NOT NULL")
        )
        pending.mark_loaded()
    return table.read().drop("record_no")


def _clean_landed_records(
    landed_records: DataFrame, settings: ListingsSettings
) -> DataFrame:
    parsed = parse_listings(landed_records, settings.fields)
    return clean_listings(
        parsed, settings, ["source", "run_at", *_WITHIN_RUN_ORDER], _WITHIN_RUN_ORDER
    )


def _to_serving_rows(
    landed_records: DataFrame, settings: ListingsSettings
) -> DataFrame:
    """Convert records with a non-null id to serving table rows. Deduplication is left to the merge."""
    return serialize_nested(
        _clean_landed_records(
            landed_records, replace(settings, deduplicate=False)
        ).filter("id IS NOT NULL")
    )


def _reconcile_superseded_rows(
    table: KeyedTable, crawls: DataFrame, read_all_records: Callable[[], DataFrame]
) -> None:
    """Recompute the stored rows that came from superseded pages, using all landed records for their ids."""
    if not table.partitions():
        return
    superseded_ids = SkewAwareLookup(
        find_superseded_records(
            table.read().select("id", "source", "run_at", *_WITHIN_RUN_ORDER), crawls
        ).select("id"),
        "id",
    )
    if superseded_ids.rows:
        replacements = dedupe_first(
            superseded_ids.join(
                read_all_records(), "left_semi", spread_by=_WITHIN_RUN_ORDER
            ),
            "id",
            _LATEST_RUN_ORDER,
        )
        table.update(
            superseded_ids.table,
            lambda existing, ids: union_all(
                existing.join(ids, "id", "left_anti"), replacements
            ),
        )


def _build_snapshot_writes(
    landed_records: DataFrame,
    run: Run,
    warehouse: Warehouse,
    settings: ListingsSettings,
) -> list[Callable[[], object]]:
    """Return callables that write ``run`` to the raw and cleaned snapshots, skipping any that holds a newer run."""
    spark = warehouse.spark
    run_records = landed_records.filter(col("run_at") == run.at)
    raw_snapshot = VersionedFolder(
        spark,
        settings.raw_path or warehouse.path("raw", settings.table),
        file_format=JSON_LINES,
    )
    clean_snapshot = VersionedFolder(
        spark, settings.clean_path or warehouse.path("clean", settings.table)
    )

    def save_cleaned(load_id: str) -> None:
        cleaned = _clean_landed_records(run_records, settings)
        non_null_counts = {
            f"filled {name}": count(quoted(name))
            for name in settings.fields
            if name in cleaned.columns
        }
        metrics = clean_snapshot.replace(cleaned, load_id, measures=non_null_counts)
        if missing_fields := [
            name for name in settings.fields if metrics.get(f"filled {name}") == 0
        ]:
            log.warning(
                "%s: configured fields are missing: %s",
                run.load,
                ", ".join(missing_fields),
            )

    return [
        partial(save, f"{run.load}-{len(snapshot.history())}")
        for snapshot, save in (
            (raw_snapshot, partial(json_snapshot, run_records, raw_snapshot.path)),
            (clean_snapshot, save_cleaned),
        )
        if (Run.latest(snapshot.loads()) or run) <= run
    ]
