"""Extract records from possibly incomplete crawls. A crawl is one shelter's pages in one run, in ``page_no`` order."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from terrace.errors import MissingSourceError
from terrace.functions.documents import is_valid_json_object
from terrace.operators.columns import union_all
from terrace.operators.joins import expand_over
from terrace.operators.ranking import exclusive_running_sum
from terrace.operators.skew import SkewAwareLookup
from terrace.paths import StoragePath
from terrace.runtime import checkpoint_with_metrics, checkpoint_and_coalesce
from terrace.sources.pages import extract_page_records

log = logging.getLogger(__name__)

CRAWL_KEYS = ["run_at", "shelter_id"]

# Sort keys for the records within a crawl.
RECORD_ORDER = ["page_no", "page_position"]


class ExtractionResult(NamedTuple):
    """Extracted records and the outcome of each crawl.

    ``records`` has the crawl keys, ``source`` (``live`` or ``mock``), ``page_no``, ``page_position`` and
    ``raw_json``. ``crawls`` is the result of :func:`classify_crawls`.
    """

    records: DataFrame
    crawls: DataFrame


def classify_crawls(pages: DataFrame) -> DataFrame:
    """Return one row per crawl with its ``first_page``, first failed page (``stop``, if any) and ``outcome``.

    The outcome is ``mock`` if the first page failed, ``cut`` if a later page failed, and ``whole`` otherwise.
    A page succeeds only if its HTTP status is below 400 and its body is a valid JSON object.
    """
    is_successful = expr("coalesce(http_status < 400, false)") & is_valid_json_object(
        "body"
    )
    return (
        pages.select(*CRAWL_KEYS, "page_no", is_successful.alias("good"))
        .groupBy(*CRAWL_KEYS)
        .agg(
            expr("min(page_no) AS first_page"),
            expr("min(page_no) FILTER (WHERE NOT good) AS stop"),
            expr(
                "if(bool_and(good), 'whole', if(min_by(good, page_no), 'cut', 'mock')) AS outcome"
            ),
        )
    )


def read_sample_file(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a fallback sample from a file containing a JSON array of records. Return None if the file is missing."""
    if not StoragePath(spark, path).is_file():
        return None
    page = spark.read.text(path, wholetext=True).selectExpr(
        """'{"data":' || value || '}' AS body"""
    )
    return extract_page_records(page, "data").selectExpr(
        "page_position AS record_no", "raw_json"
    )


def read_with_fallback(
    pages: DataFrame, fallback: DataFrame | None, records_field: str = "data"
) -> ExtractionResult:
    """Extract each crawl's records up to its first failed page, using the fallback sample if its first page failed.

    Successful pages after a failure are ignored because the crawl has a gap. A successful but empty page does
    not trigger the fallback. Raises :class:`MissingSourceError` if a crawl needs the sample and none is given.

    Pages are scanned twice, for validation and for parsing, which is cheaper than materializing them in between.
    """
    crawls, counts = checkpoint_with_metrics(
        classify_crawls(pages),
        cut=expr("count_if(outcome = 'cut')"),
        mock=expr("count_if(outcome = 'mock')"),
    )
    level = logging.WARNING if counts["cut"] or counts["mock"] else logging.INFO
    log.log(
        level,
        "of %(rows)d crawls, %(cut)d were cut short and %(mock)d fell back to the sample",
        counts,
    )
    if counts["mock"] and fallback is None:
        raise MissingSourceError(
            f"{counts['mock']} crawls failed on their first page, and the fallback sample is missing"
        )

    failure_lookup = SkewAwareLookup(
        crawls.filter("stop IS NOT NULL").select(*CRAWL_KEYS, "stop"), CRAWL_KEYS
    )
    valid_pages = failure_lookup.join(pages, "left", spread_by="page_no").filter(
        "stop IS NULL OR page_no < stop"
    )
    records = extract_page_records(
        valid_pages.selectExpr(*CRAWL_KEYS, "'live' AS source", "page_no", "body"),
        records_field,
    )
    if counts["mock"]:
        sample = fallback.filter(is_valid_json_object("raw_json")).selectExpr(
            "record_no AS page_position", "raw_json"
        )
        fallback_crawls = crawls.filter("outcome = 'mock'").selectExpr(
            *CRAWL_KEYS, "'mock' AS source", "stop AS page_no"
        )
        records = union_all(records, expand_over(fallback_crawls, sample))
    return ExtractionResult(records, crawls)


def find_superseded_records(records: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return previously extracted records that late-arriving pages have invalidated.

    A live record is superseded by a failed page that precedes its own. A fallback record is superseded by
    a new first page that precedes the failed page that triggered the fallback.
    """
    candidates = SkewAwareLookup(crawls.drop("outcome"), CRAWL_KEYS).join(
        records, "inner", spread_by=RECORD_ORDER
    )
    return candidates.filter(
        "if(source = 'live', page_no > stop, page_no > first_page)"
    ).select(*records.columns)


def number_records(records: DataFrame) -> DataFrame:
    """Add ``seq``, a 1-based row number within each crawl. Only the per-page counts are sorted."""
    page_keys = [*CRAWL_KEYS, "page_no"]
    # Positions in the fallback sample may have gaps, unlike those in a live page.
    sample_positions = expr(
        "sort_array(collect_list(if(source = 'mock', page_position, NULL))) AS positions"
    )
    page_counts = checkpoint_and_coalesce(
        records.groupBy(*page_keys).agg(expr("count(*) AS count"), sample_positions)
    )
    position_expr = (
        "if(source = 'mock', array_position(positions, page_position), page_position)"
    )
    offsets = exclusive_running_sum(page_counts, CRAWL_KEYS, "page_no", "count")
    return records.join(offsets, page_keys).selectExpr(
        *records.columns, f"before + {position_expr} AS seq"
    )
