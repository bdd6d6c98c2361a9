"""Cleaning and validation for the tables in the children-in-care return."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull

from terrace.errors import DataQualityError
from terrace.functions.dates import is_invalid_date
from terrace.operators import cleaning
from terrace.operators.columns import normalize_column_names
from terrace.plans.care import definitions

log = logging.getLogger(__name__)


def clean_case_table(
    df: DataFrame,
    collection_end: date = definitions.COLLECTION_END,
    drop: Sequence[str] = definitions.INDEX_COLUMNS,
) -> DataFrame:
    """Clean any care table based on the columns present. Source columns not in ``drop`` are kept with lowercase names.

    Adds ``<name>_dt`` for each date column, ``ethnicity`` from ``ethnic``, and ``age`` and ``age_buckets``
    from ``dob``. Invalid values produce nulls; use :func:`report_validation_errors` to report them.
    """
    cleaned_df = cleaning.parse_dmy_dates(
        normalize_column_names(df).drop(*drop), definitions.DATE_COLUMNS, "null"
    )
    columns = cleaned_df.columns
    if "ethnic" in columns:
        cleaned_df = cleaning.map_codes(
            cleaned_df, "ethnic", definitions.ETHNICITY, "null", "ethnicity"
        )
    if "dob" in columns:
        age_df = cleaning.age_in_years(cleaned_df, "dob_dt", collection_end)
        cleaned_df = cleaning.age_bands(
            age_df, "age", definitions.AGE_BANDS, definitions.AGE_UNKNOWN, "age_buckets"
        )
    return cleaned_df


def with_durations(cleaned_df: DataFrame) -> DataFrame:
    """Add ``decom_year`` and ``days`` to episodes of care, and calendar and business days to absences."""
    columns = set(cleaned_df.columns)
    if "decom_dt" in columns:
        cleaned_df = cleaning.with_year(cleaned_df, "decom_dt")
    for end_date_col in ("dec_dt", "date_ceased_dt"):
        if {"decom_dt", end_date_col} <= columns:
            cleaned_df = cleaning.calendar_days_between(
                cleaned_df, "decom_dt", end_date_col, "days"
            )
    if {"mis_start_dt", "mis_end_dt"} <= columns:
        cleaned_df = cleaning.calendar_days_between(
            cleaned_df, "mis_start_dt", "mis_end_dt"
        )
        cleaned_df = cleaning.business_days_between(
            cleaned_df, "mis_start_dt", "mis_end_dt"
        )
    return cleaned_df


def report_validation_errors(
    cleaned_df: DataFrame, table_name: str, strict: bool = False
) -> dict[str, int]:
    """Count invalid dates and unknown codes per column. If any are found, log a warning, or raise if ``strict``."""
    count_exprs = build_error_count_exprs(cleaned_df)
    totals = cleaned_df.agg(*count_exprs.values()).first() if count_exprs else ()
    return check_error_counts(dict(zip(count_exprs, totals)), table_name, strict)


def build_error_count_exprs(cleaned_df: DataFrame) -> dict[str, Column]:
    """Map each validated source column to an aggregate expression that counts its errors."""
    return {
        column: count_if(is_invalid)
        for column, (_, is_invalid) in build_error_conditions(cleaned_df).items()
    }


def check_error_counts(
    totals: Mapping[str, int], table_name: str, strict: bool
) -> dict[str, int]:
    """Warn or raise like :func:`report_validation_errors`, given totals from :func:`build_error_count_exprs`."""
    counts = {column: total for column, total in totals.items() if total}
    if counts:
        summary = ", ".join(
            f"{total} x {_get_error_reason(column)} in column {column}"
            for column, total in counts.items()
        )
        if strict:
            raise DataQualityError(f"{table_name}: {summary}")
        log.warning("%s: %s", table_name, summary)
    return counts


def build_error_conditions(cleaned_df: DataFrame) -> dict[str, tuple[str, Column]]:
    """Map each validated source column to its error reason and a condition that matches invalid values."""
    columns = cleaned_df.columns
    conditions = {
        name: is_invalid_date(col(name), col(f"{name}_dt"))
        for name in columns
        if name in definitions.DATE_COLUMNS
    }
    if "ethnic" in columns:
        conditions["ethnic"] = isnull("ethnicity")
    return {
        name: (_get_error_reason(name), is_invalid)
        for name, is_invalid in conditions.items()
    }


def _get_error_reason(column: str) -> str:
    return "bad_date" if column in definitions.DATE_COLUMNS else "unknown_code"
