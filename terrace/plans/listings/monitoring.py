"""Feed monitoring: freshness checks, run audits, schema drift and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from terrace.functions.documents import LOSSLESS_JSON_OPTIONS
from terrace.functions.values import collection_literal
from terrace.operators.joins import densify
from terrace.operators.loads import (
    MAX_AGE_HOURS,
    dedupe_first,
    check_freshness,
    audit_load,
)
from terrace.operators.ranking import global_row_number
from terrace.operators.records import count_json_fields, parse_json_records
from terrace.operators.skew import SkewAwareLookup
from terrace.plans.listings.settings import FIELDS
from terrace.sources.crawls import classify_crawls, read_with_fallback
from terrace.sources.pages import extract_page_records


def feed_freshness(pages: DataFrame, max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Return each shelter's last crawl with a valid first page, with its age and status as of the latest run."""
    crawls = classify_crawls(pages).withColumn(
        "live_at", expr("if(outcome = 'mock', NULL, run_at)")
    )
    freshness = check_freshness(
        crawls,
        "shelter_id",
        "live_at",
        pages.agg(F.max("run_at")).scalar(),
        max_age_hours,
    )
    return freshness.withColumnRenamed("latest_at", "last_live_at")


def audit_runs(
    pages: DataFrame, fallback: DataFrame | None, stored_records: DataFrame
) -> DataFrame:
    """Return per-run counts of crawls by outcome and of records received, dropped, inserted and replaced."""
    extraction = read_with_fallback(pages, fallback)
    crawl_counts = extraction.crawls.groupBy("run_at").agg(
        expr("count(*) AS crawls"),
        expr("count_if(outcome = 'mock') AS mock_crawls"),
        expr("count_if(outcome = 'cut') AS cut_crawls"),
    )
    audit = audit_load(
        stored_records,
        parse_json_records(extraction.records, "raw_json", "id string"),
        "id",
    )
    renamed = audit.withColumnsRenamed(
        {"without_key": "without_id", "known_keys": "replaced", "new_keys": "inserted"}
    )
    record_counts = renamed.select(
        "run_at", "received", "without_id", "duplicates", "replaced", "inserted"
    )
    return densify(record_counts, crawl_counts, "run_at")


def field_drift(pages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the record count and ``state`` (``kept``, ``dropped`` or ``missing``) of each field in each run."""
    configured_fields = collection_literal(list(fields), "array<string>")
    expected = (
        pages.select("run_at")
        .distinct()
        .select("run_at", explode(configured_fields), lit(0))
    )
    counts = count_json_fields(
        extract_page_records(pages, "data"), "raw_json", by="run_at"
    ).union(expected)
    is_dropped = (
        ~array_contains(configured_fields, col("field")) if fields else lit(False)
    )
    state = (
        when(is_dropped, "dropped")
        .when(F.sum("records") > 0, "kept")
        .otherwise("missing")
    )
    return counts.groupBy("run_at", "field").agg(
        F.sum("records").alias("records"), state.alias("state")
    )


def diff_consecutive_runs(records: DataFrame) -> DataFrame:
    """Return the listings that are ``new``, ``changed`` or ``gone`` in each run compared with the previous run.

    Attributes are compared by SHA-256 digest, so long descriptions are read in full but never shuffled.
    """
    runs = global_row_number(records.select("run_at").distinct(), "run_at", "run")
    runs = SkewAwareLookup(
        runs.join(
            runs.selectExpr("run - 1 AS run", "run_at AS next_run_at"), "run", "left"
        ),
        "run_at",
    )
    digest = sha2(to_json(struct("attributes.*"), LOSSLESS_JSON_OPTIONS), 256).alias(
        "digest"
    )
    digests = records.filter("id IS NOT NULL").select(
        "id", "record_no", "shelter_id", "run_at", digest
    )
    digests = runs.join(digests, "inner", spread_by="record_no")
    # Deduplication leaves one row per id and run, so window partition size is bounded by the number of runs.
    id_window = Window.partitionBy("id").orderBy("run")
    run = col("run")
    in_previous_run = lag(run).over(id_window).eqNullSafe(run - 1)
    in_next_run = lead(run).over(id_window).eqNullSafe(run + 1)
    is_changed = lag("digest").over(id_window) != col("digest")
    snapshots = dedupe_first(digests, ["id", "run"], "record_no").withColumns(
        {
            "on_arrival": when(~in_previous_run & (run > 1), "new").when(
                is_changed, "changed"
            ),
            "afterwards": when(~in_next_run & isnotnull("next_run_at"), "gone"),
        }
    )
    changes = snapshots.selectExpr(
        "id", "shelter_id", "stack(2, run_at, on_arrival, next_run_at, afterwards)"
    )
    return (
        changes.toDF("id", "shelter_id", "run_at", "change")
        .dropna(subset="change")
        .select("run_at", "id", "change", "shelter_id")
    )
