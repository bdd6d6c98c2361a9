"""Strict date parsing and calendar arithmetic.

Spark's casts accept more than these formats allow (``2015``, padding, trailing text), so each parser
validates the format with a regex and relies on the cast only for calendar validity. Year 0 is rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    date_add,
    date_from_unix_date,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    make_date,
    pmod,
    regexp_replace,
    rpad,
    substring,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
    weekofyear,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR_PATTERN = r"(?!0000)\d{4}"
_CALENDAR_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"
_COMPACT_DATE_PATTERN = rf"^({_YEAR_PATTERN})(\d\d)(\d\d)\z"
_WEEK_DATE_PATTERN = rf"^{_YEAR_PATTERN}(-W\d\d(-[1-7])?|W\d\d[1-7]?)\z"
_DMY_DATE_PATTERN = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
_TIMESTAMP_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_calendar_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``2015-05-19``, returning null if invalid."""
    return when(text.rlike(_CALENDAR_DATE_PATTERN), text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO calendar date (``2015-05-19``, ``20150519``) or week date (``2015-W21-2``, ``2015W21``).

    Invalid input returns null.
    """
    return coalesce(
        parse_calendar_date(text),
        _parse_date_with_pattern(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        when(text.rlike(_WEEK_DATE_PATTERN), _parse_week_date(text)),
    )


def parse_dmy_date(text: Column) -> Column:
    """Parse a day/month/year date such as ``01/02/2014`` or ``1/2/2014``, returning null if invalid."""
    return _parse_date_with_pattern(text, _DMY_DATE_PATTERN, "$3-$2-$1")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with seconds, up to six fractional digits and ``Z`` or an offset; null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_invalid_date(text: Column, parsed: Column) -> Column:
    """Check whether a date string failed to parse. Null and blank strings count as missing, not invalid."""
    return isnull(parsed) & isnotnull(text) & text.rlike(r"(?U)\S")


def elapsed_years(start: Column, end: Column) -> Column:
    """Count completed years, truncated toward zero. In non-leap years, 29 February is treated as 28 February."""
    years = F.year(end) - F.year(start)
    anniversary = add_months(start, years * 12)
    return (
        when((years > 0) & (anniversary > end), years - 1)
        .when((years < 0) & (anniversary < end), years + 1)
        .otherwise(years)
    )


def business_days(start: Column, end: Column) -> Column:
    """Return the signed Monday-to-Friday day count, including ``start`` and excluding ``end`` in either direction."""
    # The Unix epoch was a Thursday, so +3 aligns to Monday. For reversed ranges, shift both bounds one day later.
    offset = when(end < start, 4).otherwise(3)

    def count_weekdays_before(date: Column) -> Column:
        day_index = unix_date(date) + offset
        return floor(day_index / 7) * 5 + least(pmod(day_index, 7), lit(5))

    return (count_weekdays_before(end) - count_weekdays_before(start)).cast("int")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the signed difference between two timestamps in microseconds."""
    return unix_micros(end) - unix_micros(start)


def elapsed_units(start: Column, end: Column, unit_micros: int) -> Column:
    """Count whole fixed-length time units between two timestamps, truncated toward zero."""
    return call_function("div", elapsed_micros(start, end), lit(unit_micros))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_units_since_epoch(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return pmod(_units_since_epoch(instant, MICROS_PER_HOUR), 24)


def utc_hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        _units_since_epoch(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def _units_since_epoch(instant: Column, unit_micros: int) -> Column:
    micros = unix_micros(instant)
    unit = lit(unit_micros)
    return call_function("div", micros - pmod(micros, unit), unit)


def _parse_date_with_pattern(
    text: Column, pattern: str, iso_replacement: str
) -> Column:
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def _parse_week_date(text: Column) -> Column:
    digits = rpad(translate(text, "-W", ""), 7, "1")
    year, week, weekday = (
        substring(digits, *span).try_cast("int") for span in ((1, 4), (5, 2), (7, 1))
    )
    # ISO week 1 contains 4 January. An out-of-range week rolls over to a different week number and is rejected.
    jan_4 = make_date(year, lit(1), lit(4))
    date = date_add(jan_4, week * 7 + weekday - 8 - F.weekday(jan_4))
    return when((weekofyear(date) == week) & (F.year(date) <= 9999), date)
