"""Row filters. String comparisons are exact, and nulls never satisfy an active predicate."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnan, isnotnull, lit, nanvl

from terrace.functions.names import ColumnNames, as_name_list

# Sentinel value that disables a facet filter.
ALL = "All"

# A score is reliable above MIN_VOTES votes. SCORE_FLOOR is the default minimum score shown to viewers.
MIN_VOTES = 100
SCORE_FLOOR = 4.0


def is_complete(non_blank: ColumnNames = (), non_null: ColumnNames = ()) -> Column:
    """Return the predicate used by :func:`filter_complete`."""
    return _all_of(
        [
            *(F.col(name) != "" for name in as_name_list(non_blank)),
            *map(isnotnull, as_name_list(non_null)),
        ]
    )


def is_reliable(score: str, votes: str, min_votes: int = MIN_VOTES) -> Column:
    """Return the predicate used by :func:`filter_reliable`."""
    return (nanvl(score, lit(0)) > 0) & (F.col(votes) > min_votes)


def filter_complete(
    df: DataFrame, non_blank: ColumnNames = (), non_null: ColumnNames = ()
) -> DataFrame:
    """Keep rows where ``non_blank`` is neither null nor empty and ``non_null`` is not null. Values are not trimmed."""
    return df.filter(is_complete(non_blank, non_null))


def filter_reliable(
    df: DataFrame, score: str, votes: str, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Keep rows with a positive score and more than ``min_votes`` votes."""
    return df.filter(is_reliable(score, votes, min_votes))


def filter_at_least(
    df: DataFrame, col: str, threshold: float | None = None, floor: float = SCORE_FLOOR
) -> DataFrame:
    """Keep rows where ``col`` is at or above the threshold, and add a ``threshold`` column.

    The threshold defaults to the greater of ``floor`` and the column's minimum.
    """
    df = df.filter(~isnan(col))
    if threshold is None:
        threshold_expr = df.agg(greatest(F.min(col), lit(float(floor)))).scalar()
    else:
        threshold_expr = lit(float(threshold))
    return df.withColumn("threshold", threshold_expr).filter(
        F.col(col) >= F.col("threshold")
    )


def filter_facets(df: DataFrame, selections: Mapping[str, Any]) -> DataFrame:
    """Keep rows that match every selected value. ``"All"`` disables the filter for that column."""
    return df.filter(
        _all_of(
            F.col(name) == value for name, value in selections.items() if value != ALL
        )
    )


def filter_any_of(df: DataFrame, col: str, values: Collection[Any]) -> DataFrame:
    """Keep rows where ``col`` is in ``values``."""
    return df.filter(F.col(col).isin(list(values)))


def drop_self_loops(
    df: DataFrame, origin: str = "origin", destination: str = "destination"
) -> DataFrame:
    """Keep rows whose origin and destination are non-null and different."""
    return df.filter(F.col(origin) != F.col(destination))


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))
