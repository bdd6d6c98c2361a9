"""Source tracking for each shelter's listings, so a dashboard can flag when it shows the offline sample."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, now

from terrace.functions.dates import utc_date
from terrace.operators.joins import count_children
from terrace.runtime import coalesce_by_row_count, checkpoint_with_metrics
from terrace.sources.crawls import CRAWL_KEYS, ExtractionResult
from terrace.sources.keyed import KeyedTable
from terrace.sources.loading import upsert_batch
from terrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CRAWL_LOG_SCHEMA = "run_at timestamp, shelter_id bigint, source string, records bigint, loaded_at timestamp"


def record_crawls(
    extraction: ExtractionResult, warehouse: Warehouse, table_name: str
) -> None:
    """Upsert each crawl's source and record count into the ``<table_name>_runs`` crawl log."""
    crawls = extraction.crawls.selectExpr(
        *CRAWL_KEYS, "if(outcome = 'mock', 'mock', 'live') AS source"
    )
    entries = count_children(
        crawls, extraction.records, CRAWL_KEYS, "page_position", "records"
    )
    entries, metrics = checkpoint_with_metrics(
        entries.withColumn("loaded_at", now()), empty=expr("count_if(records = 0)")
    )
    if metrics["empty"]:
        log.warning(
            "%(empty)d of %(rows)d crawls gave no records and change no listing",
            metrics,
        )
    crawl_log = KeyedTable(
        warehouse,
        "report",
        f"{table_name}_runs",
        _CRAWL_LOG_SCHEMA,
        partition=utc_date(col("run_at")),
    )
    upsert_batch(crawl_log, coalesce_by_row_count(entries, metrics["rows"]), CRAWL_KEYS)


def read_stored_sources(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return ``source``, ``updated_at`` and ``showing_sample`` for each logged shelter's latest non-empty crawl.

    The source is null for a shelter with no such crawl. The result is empty before the first load.
    """
    crawls = warehouse.folder("report", f"{table_name}_runs", _CRAWL_LOG_SCHEMA).read()
    latest_crawls = crawls.groupBy("shelter_id").agg(
        expr("max(if(records > 0, struct(run_at, source), NULL)) AS latest")
    )
    return latest_crawls.selectExpr(
        "shelter_id",
        "latest.source",
        "latest.run_at AS updated_at",
        "latest.source <=> 'mock' AS showing_sample",
    )
