"""Entry points for the care workload. Jobs write their tables to ``warehouse`` or to a temporary warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.filters import filter_any_of
from terrace.operators.joins import flag_membership
from terrace.operators.measures import frequency_share_filled
from terrace.plans.care import cleaning, measures, validation
from terrace.plans.care.definitions import (
    COLLECTION_YEAR,
    KEYS,
    NOT_STATED,
    get_collection_end,
)
from terrace.sources.inputs import SCHEMAS, list_inputs, read_input
from terrace.sources.warehouse import Warehouse


def care_clean_header(
    spark: SparkSession,
    data_dir: str,
    *,
    collection_year: int = COLLECTION_YEAR,
    strict: bool = False
) -> DataFrame:
    """Return child headers with parsed dates, ethnic groups, and age and age band as of the collection end date."""
    cleaned = cleaning.clean_case_table(
        read_input(spark, data_dir, "care_header"), get_collection_end(collection_year)
    )
    cleaning.report_validation_errors(cleaned, "care_header", strict)
    return cleaned


def care_clean_episodes(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return care episodes with parsed dates, start year and duration in days."""
    cleaned = cleaning.clean_case_table(read_input(spark, data_dir, "care_episodes"))
    cleaning.report_validation_errors(cleaned, "care_episodes", strict)
    return cleaning.with_durations(cleaned)


def care_missing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each absence in calendar days and business days."""
    absences = cleaning.with_durations(
        _read_cleaned_table(spark, data_dir, "care_missing")
    )
    return absences.select(
        "row_index",
        "child",
        "mis_start_dt",
        "mis_end_dt",
        "calendar_days",
        "business_days",
    )


def care_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid date and unknown ethnicity code that would fail strict cleaning."""
    return validation.find_value_errors(_read_tables(spark, data_dir))


def care_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate single-column and composite keys."""
    return validation.find_duplicate_keys(_read_tables(spark, data_dir))


def care_children_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return children who have episodes or absences but no header row."""
    tables = _read_tables(spark, data_dir)
    header = tables.pop("care_header")
    return validation.find_children_without_header(header, tables)


def care_episode_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and overlaps between each child's consecutive care episodes."""
    return validation.find_episode_gaps_and_overlaps(
        _read_cleaned_table(spark, data_dir, "care_episodes")
    )


def care_ethnicity_not_stated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header rows whose ethnicity was refused or not obtained, for follow-up."""
    header = filter_any_of(
        read_input(spark, data_dir, "care_header"), "ethnic", NOT_STATED
    )
    return header.select("row_index", "child", "authority", "dob", "ethnic")


def care_children_missing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each child with a care episode has also gone missing."""
    episodes, missing = (
        read_input(spark, data_dir, name) for name in ("care_episodes", "care_missing")
    )
    return flag_membership(episodes, missing, "child")


def care_mother_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of header rows by motherhood status, treating missing values as No."""
    return frequency_share_filled(
        read_input(spark, data_dir, "care_header"), "mother", "mother", "No"
    )


def care_authority_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare authorities by episodes per child and by the share of children who went missing."""
    episodes, missing = (
        read_input(spark, data_dir, name) for name in ("care_episodes", "care_missing")
    )
    return measures.authority_measures(episodes, missing)


def care_year_end_census(
    spark: SparkSession, data_dir: str, *, collection_year: int = COLLECTION_YEAR
) -> DataFrame:
    """Count care entries, exits and children in care on 31 March per authority and collection year."""
    return measures.year_end_census(
        _read_cleaned_table(spark, data_dir, "care_episodes"), collection_year
    )


def care_missing_by_age(
    spark: SparkSession, data_dir: str, *, collection_year: int = COLLECTION_YEAR
) -> DataFrame:
    """Count children who went missing and their absences by age, with the mean absence duration."""
    absences = cleaning.with_durations(
        _read_cleaned_table(spark, data_dir, "care_missing")
    )
    return measures.missing_by_age(
        _read_cleaned_table(spark, data_dir, "care_header", collection_year), absences
    )


def care_missing_with_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each absence to the child's placement as of the absence start date."""
    missing, episodes = (
        _read_cleaned_table(spark, data_dir, name)
        for name in ("care_missing", "care_episodes")
    )
    return measures.missing_with_placement(missing, episodes)


def care_placement_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled matrix of children's moves between placement types."""
    return measures.placement_moves(
        _read_cleaned_table(spark, data_dir, "care_episodes")
    )


def _read_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in KEYS}


def _read_cleaned_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    collection_year: int = COLLECTION_YEAR,
) -> DataFrame:
    """Read and clean an input table, keeping its ``row_index`` column."""
    return cleaning.clean_case_table(
        read_input(spark, data_dir, name), get_collection_end(collection_year), drop=()
    )
