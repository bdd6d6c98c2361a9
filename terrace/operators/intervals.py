"""Point-in-time joins of dated events to validity periods that may overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, least, lit, struct, unix_date

from terrace.operators.skew import SkewAwareLookup
from terrace.runtime import pin

# Keys with at most this many periods use a direct range join.
MAX_DIRECT_JOIN_PERIODS = 512

# Days are numbered from 1 January of year 1; 22 bits cover dates beyond year 9999.
_EPOCH_DAY = 719_162
_DAY_BITS = 22

# Dyadic decomposition: block b at level l covers the days [b * 2^l, (b + 1) * 2^l). An interval needs at most
# two blocks per level, one at each end, skipping any whose parent block also fits inside the interval.
_SPAN_BLOCKS_SQL = """
inline(flatten(transform(sequence(0, length(bin(_until - _from)) - 1), level -> transform(
    filter(
        array(shiftright(_from + shiftleft(1, level) - 1, level), shiftright(_until, level) - 1),
        (block, side) -> block % 2 != side
            AND shiftleft(block, level) >= _from AND shiftleft(block + 1, level) <= _until),
    block -> named_struct('_level', level, '_block', block)))))
"""
_DAY_BLOCKS_SQL = f"posexplode(transform(sequence(0, {_DAY_BITS}), level -> shiftright(_day, level))) AS (_level, _block)"


def join_covering_period(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    *,
    at: str,
    start: str,
    end: str,
    take: Sequence[str],
    direct_periods: int = MAX_DIRECT_JOIN_PERIODS,
) -> DataFrame:
    """Join each event to its key's period covering the date ``at``, adding the ``start`` and ``take`` columns.

    Periods are half-open, ``[start, end)``, and a null end is unbounded. If several match, the latest
    start is used, with ties broken by the lowest ``take`` values. Unmatched events get nulls.

    A direct range join is quadratic for a hot key. Keys with many periods therefore use an
    equi-join on aligned blocks of days, which has a bounded cost per row.
    """
    max_day = lit(2**_DAY_BITS)
    intervals = pin(
        periods.select(
            key,
            (unix_date(start) + _EPOCH_DAY).alias("_from"),
            least(unix_date(end) + _EPOCH_DAY, max_day).alias("_until"),
            struct((-unix_date(start)).alias("_recency"), *take, start).alias(
                "_period"
            ),
        )
    ).filter(isnotnull(key) & expr("_from < _until"))
    events_with_day = pin(events.withColumn("_day", unix_date(at) + _EPOCH_DAY))
    days = events_with_day.select(key, "_day").dropna().distinct()

    hot_keys = SkewAwareLookup(
        intervals.groupBy(key)
        .count()
        .filter(col("count") > direct_periods)
        .drop("count"),
        key,
    )
    direct_intervals = (
        hot_keys.join(intervals, "left_anti", spread_by="_period")
        if hot_keys.rows
        else intervals
    )
    matches = (
        days.join(direct_intervals, key)
        .filter("_from <= _day AND _day < _until")
        .select(key, "_day", "_period")
    )
    if hot_keys.rows:
        hot_key_days = hot_keys.join(days, "left_semi", spread_by="_day")
        hot_key_intervals = hot_keys.join(intervals, "left_semi", spread_by="_period")
        matches = matches.union(_match_in_blocks(hot_key_days, hot_key_intervals, key))

    best_periods = SkewAwareLookup(
        _select_best_period(matches, [key, "_day"]), [key, "_day"]
    )
    joined = best_periods.join(events_with_day, "left", spread_by=events.columns)
    return joined.select(
        *events.columns, *[f"_period.{name}" for name in (start, *take)]
    )


def _match_in_blocks(days: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Match each day to the highest-priority period of every block that contains it."""
    join_keys = [key, "_level", "_block"]
    distinct_intervals = _select_best_period(intervals, [key, "_from", "_until"])
    best_periods = _select_best_period(
        distinct_intervals.selectExpr(key, "_period", _SPAN_BLOCKS_SQL), join_keys
    )
    return (
        days.selectExpr(key, "_day", _DAY_BLOCKS_SQL)
        .join(best_periods, join_keys)
        .select(key, "_day", "_period")
    )


def _select_best_period(candidates: DataFrame, keys: list[str]) -> DataFrame:
    return candidates.groupBy(*keys).agg(expr("min(_period) AS _period"))
