"""Row-level type casting, code mapping and derived columns. None of these require a shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, raise_error, when, year
from pyspark.sql.types import DateType

from terrace.functions import dates
from terrace.functions.names import ColumnNames, as_name_list
from terrace.functions.values import band_label, code_label, to_finite_number

OnError = Literal["raise", "null"]


def parse_iso_dates(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Parse ISO calendar or week date strings in place. Invalid values become null."""
    return df.withColumns(
        {name: dates.parse_iso_date(F.col(name)) for name in as_name_list(cols)}
    )


def parse_dmy_dates(
    df: DataFrame, cols: ColumnNames, on_error: OnError = "raise"
) -> DataFrame:
    """Parse each listed day/month/year column into ``<col>_dt``, skipping missing columns.

    Null and blank values become null. Depending on ``on_error``, other unparseable values either
    fail the job with an error naming the column or become null.
    """
    parsed_cols = {}
    for name in (name for name in df.columns if name in as_name_list(cols)):
        raw = F.col(name)
        parsed = dates.parse_dmy_date(raw)
        if _should_raise(on_error):
            parsed = when(
                dates.is_invalid_date(raw, parsed),
                raise_error(f"bad date in column {name}"),
            ).otherwise(parsed)
        parsed_cols[f"{name}_dt"] = parsed
    return df.withColumns(parsed_cols)


def parse_timestamps(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Parse ISO timestamp strings with a time zone in place. Other values become null."""
    return df.withColumns(
        {name: dates.parse_iso_timestamp(F.col(name)) for name in as_name_list(cols)}
    )


def age_in_years(
    df: DataFrame, dob: str, as_of: date | Column, name: str = "age"
) -> DataFrame:
    """Add the age in whole years at ``as_of``, truncated toward zero."""
    return df.withColumn(name, dates.elapsed_years(F.col(dob), lit(as_of)))


def age_bands(
    df: DataFrame,
    age: str,
    bands: Sequence[tuple[float, str]],
    unknown: str | None = None,
    name: str = "age_band",
) -> DataFrame:
    """Add the label of the first ``(bound, label)`` whose bound exceeds the age, or ``unknown`` if none does."""
    return df.withColumn(name, coalesce(band_label(F.col(age), bands), lit(unknown)))


def map_codes(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, str],
    on_unknown: OnError = "raise",
    name: str | None = None,
) -> DataFrame:
    """Map codes to labels, in place or as ``name``. Unknown or null codes raise or become null, per ``on_unknown``."""
    label = code_label(F.col(col), mapping)
    if _should_raise(on_unknown):
        label = coalesce(label, raise_error(f"unknown code in column {col}"))
    return df.withColumn(name or col, label)


def calendar_days_between(
    df: DataFrame, start: str, end: str, name: str = "calendar_days"
) -> DataFrame:
    """Add the signed number of days between two dates, or of full 24-hour periods between two timestamps."""
    if isinstance(df.schema[start].dataType, DateType):
        return df.withColumn(name, datediff(end, start))
    return df.withColumn(
        name, dates.elapsed_units(F.col(start), F.col(end), dates.MICROS_PER_DAY)
    )


def business_days_between(
    df: DataFrame, start: str, end: str, name: str = "business_days"
) -> DataFrame:
    """Add the signed number of weekdays (Monday to Friday) from ``start`` (inclusive) to ``end`` (exclusive)."""
    return df.withColumn(name, dates.business_days(F.col(start), F.col(end)))


def with_year(df: DataFrame, date_col: str, name: str | None = None) -> DataFrame:
    """Add the calendar year. The default name derives from ``date_col``, e.g. ``decom_dt`` gives ``decom_year``."""
    return df.withColumn(name or f"{date_col.removesuffix('_dt')}_year", year(date_col))


def coerce_numeric(df: DataFrame, cols: ColumnNames, default: float = 0) -> DataFrame:
    """Cast columns to numbers in place: booleans become 0 or 1, strings are parsed, invalid values get ``default``."""
    schema, fill = df.schema, lit(float(default))
    return df.withColumns(
        {
            name: coalesce(to_finite_number(F.col(name), schema[name].dataType), fill)
            for name in as_name_list(cols)
        }
    )


def _should_raise(on_error: OnError) -> bool:
    if on_error not in ("raise", "null"):
        raise ValueError(f"expected 'raise' or 'null', not {on_error!r}")
    return on_error == "raise"
