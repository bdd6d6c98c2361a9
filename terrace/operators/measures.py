"""Counts, shares and distributions. Input is aggregated to one row per category before further processing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    try_divide,
)

from terrace.functions.names import ColumnNames, quoted
from terrace.functions.values import collection_literal, percentage
from terrace.operators.cleaning import coerce_numeric
from terrace.operators.columns import union_all
from terrace.operators.filters import filter_any_of
from terrace.operators.joins import densify, flag_membership
from terrace.operators.ranking import global_row_number


def category_counts(df: DataFrame, col: str) -> DataFrame:
    """Return each distinct non-null ``value`` of a column with its ``count``, unordered."""
    return df.dropna(subset=[col]).groupBy(F.col(col).alias("value")).count()


def frequency_share(df: DataFrame, col: str, measure: str) -> DataFrame:
    """Return ``measure``, ``value``, ``count`` and ``percentage`` per non-null value. The total also excludes nulls."""
    counts = category_counts(df, col)
    share = percentage(F.col("count"), counts.agg(F.sum("count")).scalar())
    return counts.select(
        lit(measure).alias("measure"), "value", "count", share.alias("percentage")
    )


def frequency_share_filled(
    df: DataFrame, col: str, measure: str, fill: str
) -> DataFrame:
    """Compute :func:`frequency_share` after replacing nulls with ``fill``."""
    return frequency_share(df.withColumn(col, coalesce(col, lit(fill))), col, measure)


def share_within(df: DataFrame, period: str, col: str, measure: str) -> DataFrame:
    """Compute :func:`frequency_share` within each ``period``. Rows with a null period are excluded."""
    counts = (
        df.dropna(subset=[period, col])
        .groupBy(F.col(period).alias("period"), F.col(col).alias("value"))
        .count()
    )
    totals = counts.groupBy("period").agg(F.sum("count").alias("total"))
    share = percentage(F.col("count"), F.col("total")).alias("percentage")
    return counts.join(totals, "period").select(
        lit(measure).alias("measure"), "period", "value", "count", share
    )


def overlap_share(
    left: DataFrame, right: DataFrame, key: ColumnNames, measure: str
) -> DataFrame:
    """Return the count and percentage of distinct ``left`` keys that are (``Yes``) and are not (``No``) in ``right``."""
    return frequency_share(flag_membership(left, right, key), "on_both", measure)


def count_of_counts(df: DataFrame, entity: str, event_type: str) -> DataFrame:
    """Count the non-null entities with exactly ``value`` rows, using the output schema of :func:`frequency_share`."""
    event_counts = (
        df.dropna(subset=[entity]).groupBy(entity).agg(count("*").alias("_events"))
    )
    return frequency_share(event_counts, "_events", event_type)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Return :func:`category_counts` sorted by descending count, with ties broken by value."""
    return category_counts(df, col).orderBy(desc("count"), "value")


def top_k_frequent(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`value_counts`, sorted by ascending count for bar charts."""
    return value_counts(df, col).limit(k).orderBy("count", "value")


def ordered_category_counts(
    df: DataFrame, col: str, categories: Sequence[str]
) -> DataFrame:
    """Return ``value``, ``place`` and ``count`` per listed category, including zeros. Other values are dropped."""
    domain = df.sparkSession.tvf.posexplode(
        collection_literal(list(categories), "array<string>")
    )
    counts = category_counts(filter_any_of(df, col, categories), col)
    return densify(
        counts, domain.selectExpr("col AS value", "pos + 1 AS place"), "value"
    )


def summary_kpis(
    df: DataFrame, distinct_col: str, flag_col: str, positive_col: str
) -> DataFrame:
    """Return a single row of summary counts, all 0 for empty input.

    ``total`` counts rows, ``distinct`` counts distinct non-null values, ``flagged`` sums ``flag_col``, and
    ``positive`` counts rows where ``positive_col`` is above 0. The last two inputs are coerced to numbers.
    """
    return coerce_numeric(df, [flag_col, positive_col]).agg(
        count("*").alias("total"),
        count_distinct(distinct_col).alias("distinct"),
        coalesce(F.sum(flag_col), lit(0)).cast("bigint").alias("flagged"),
        count_if(F.col(positive_col) > 0).alias("positive"),
    )


def flag_rates(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return the ``percentage`` of all rows with each ``flag`` set. Nulls count as unset; empty input yields no rows."""
    rates = [
        expr(f"100 * sum({quoted(flag)}) / count(*) AS {quoted(flag)}")
        for flag in flags
    ]
    return (
        coerce_numeric(df, flags)
        .agg(*rates)
        .unpivot([], None, "flag", "percentage")
        .dropna()
    )


def value_range(
    df: DataFrame, col: str, default: tuple[float, float] = (0.0, 5.0)
) -> DataFrame:
    """Return one row with a column's minimum (``low``) and maximum (``high``), or ``default`` if it has no values."""
    low, high = map(lit, default)
    non_null_df = df.dropna(subset=[col])
    return non_null_df.agg(
        coalesce(F.min(col), low).alias("low"), coalesce(F.max(col), high).alias("high")
    )


def histogram(
    df: DataFrame, col: str, bins: int = 20, default: tuple[float, float] = (0.0, 5.0)
) -> DataFrame:
    """Return ``bin``, ``bin_from``, ``bin_to`` and ``count`` for equal-width bins over the :func:`value_range`.

    Empty bins are kept, the last bin includes its upper edge, and a constant column falls in bin 1.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    low, high = map(float, value_range(df, col, default).first())
    bin_index = floor(try_divide((F.col(col) - low) * bins, lit(high - low)))
    bin_number = least(coalesce(bin_index, lit(0)) + 1, lit(bins)).cast("int")
    counts = df.dropna(subset=[col]).groupBy(bin_number.alias("bin")).count()

    edges = [low + i * (high - low) / bins for i in range(bins + 1)]
    bin_ranges = [
        {"bin": i, "bin_from": edges[i - 1], "bin_to": edges[i]}
        for i in range(1, bins + 1)
    ]
    domain = df.sparkSession.tvf.inline(
        collection_literal(
            bin_ranges, "array<struct<bin: int, bin_from: double, bin_to: double>>"
        )
    )
    return densify(counts, domain, "bin")


def facet_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return every distinct non-null ``value`` of each ``facet`` column, with its sort position as ``place``."""
    distinct_values = df.unpivot([], list(cols), "facet", "value").dropna().distinct()
    return global_row_number(distinct_values, "value", "place", partition_by="facet")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, with 0 for empty tables."""
    return union_all(
        *[
            df.select(lit(name).alias("table_name"), expr("count(*) AS row_count"))
            for name, df in tables.items()
        ]
    )
