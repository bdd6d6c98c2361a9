"""Data quality checks that list the errors an authority corrects before submitting its data return."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    datediff,
    expr,
    inline,
    isnull,
    lag,
    when,
)

from terrace.operators.columns import union_labelled
from terrace.operators.loads import dedupe_first
from terrace.operators.quality import check_unique
from terrace.plans.care import definitions
from terrace.plans.care.cleaning import clean_case_table, build_error_conditions


def find_value_errors(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return values that fail strict cleaning, by table, ``row_index`` and column. Each table is scanned once."""

    def find_table_errors(table: DataFrame) -> DataFrame:
        cleaned = clean_case_table(table, drop=())
        error_structs = [
            when(
                is_invalid,
                expr(
                    f"struct('{column}' AS column_name, {column} AS value, '{reason}' AS reason)"
                ),
            )
            for column, (reason, is_invalid) in build_error_conditions(cleaned).items()
        ]
        return cleaned.select("row_index", inline(array_compact(array(*error_structs))))

    return union_labelled(
        {name: find_table_errors(table) for name, table in tables.items()}, "table_name"
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate keys, compared as strings, with the start date as ``start_text``."""
    duplicates_by_table = {
        name: check_unique(tables[name], keys).withColumnsRenamed(
            dict.fromkeys(keys[1:], "start_text")
        )
        for name, keys in definitions.KEYS.items()
    }
    duplicates = union_labelled(duplicates_by_table, "table_name").fillna(
        {"start_text": ""}
    )
    return duplicates.select("table_name", "child", "start_text", "row_count")


def find_children_without_header(
    header: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the children in each table with no matching header row. Measures by age or ethnicity omit them."""
    child_ids = union_labelled(
        {name: table.select("child") for name, table in tables.items()}, "table_name"
    ).dropna()
    counts = child_ids.groupBy("table_name", "child").agg(expr("count(*) AS row_count"))
    return counts.join(header.select("child").distinct(), "child", "left_anti").select(
        *counts.columns
    )


def find_episode_gaps_and_overlaps(episodes: DataFrame) -> DataFrame:
    """Return cleaned episodes that do not start on the end date of the child's previous episode.

    ``finding`` is ``gap`` or ``overlap``, with its size in ``days``, or ``left_open`` if the previous episode
    has no end date. Episodes are deduplicated by child and start date, keeping the first row.
    """
    # Keep one episode per child and start date so window partitions are bounded by the date range, not the row count.
    daily = dedupe_first(
        episodes.dropna(subset=["child", "decom_dt"]),
        ["child", "decom_dt"],
        "row_index",
    )
    child_window = Window.partitionBy("child").orderBy("decom_dt")
    gap_days = datediff("decom_dt", lag("date_ceased_dt").over(child_window))
    finding = (
        when(gap_days > 0, "gap")
        .when(gap_days < 0, "overlap")
        .when(isnull(gap_days), "left_open")
    )
    return daily.select(
        "child",
        "row_index",
        lag("row_index").over(child_window).alias("previous_row_index"),
        finding.alias("finding"),
        F.abs(gap_days).alias("days"),
    ).dropna(subset=["previous_row_index", "finding"])
