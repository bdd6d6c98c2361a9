"""Data quality tests for the catalog's key and not-null constraints, returned as a results table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from terrace.operators.columns import union_labelled
from terrace.plans.catalog.records import (
    RATING_FIELDS,
    deduplicate_by_id,
    parse_stored_records,
)
from terrace.plans.catalog.reports import top_games
from terrace.runtime import pin, self_contained

# SQL predicates matching the rows that fail each test. Every table is also checked for duplicate ids.
_RAW_TESTS = {
    "readable": "NOT readable",
    "id_not_null": "readable AND source_id IS NULL",
    "name_not_null": "readable AND name IS NULL",
}
_REPORT_TESTS = {"id_not_null": "source_id IS NULL"}


@self_contained
def catalog_test_results(
    raw: Mapping[str, DataFrame], stored_report: DataFrame | None = None
) -> DataFrame:
    """Test the raw tables and the top-rated report, returning ``subject``, ``test``, ``failures`` and ``passed``.

    If ``stored_report`` is not provided, the report is derived from the raw games.
    """
    games = pin(parse_stored_records(raw["games"], RATING_FIELDS))
    parsed = {
        kind: games if kind == "games" else parse_stored_records(table, ["name"])
        for kind, table in raw.items()
    }
    results = {f"raw_{kind}": _run_tests(df, _RAW_TESTS) for kind, df in parsed.items()}
    report = (
        top_games(deduplicate_by_id(games)) if stored_report is None else stored_report
    )
    results["top_rated_games"] = run_report_key_tests(report)
    return union_labelled(results, "subject").drop("row_count")


def run_report_key_tests(report: DataFrame) -> DataFrame:
    """Test that ``source_id`` is unique and non-null. Return ``test``, ``row_count``, ``failures`` and ``passed``."""
    return _run_tests(report, _REPORT_TESTS)


def _run_tests(df: DataFrame, tests: Mapping[str, str]) -> DataFrame:
    """Run the given tests and the ``source_id`` uniqueness check in a single pass."""
    counts_by_id = df.groupBy("source_id").agg(
        expr("count(*) AS row_count"),
        expr("int(count(source_id) > 1) AS id_unique"),
        *[
            expr(f"count_if({failure_condition}) AS {test}")
            for test, failure_condition in tests.items()
        ],
    )
    totals = counts_by_id.selectExpr(
        *[
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("row_count", *tests, "id_unique")
        ]
    )
    results = totals.unpivot("row_count", None, "test", "failures")
    return results.selectExpr("test", "row_count", "failures", "failures = 0 AS passed")
