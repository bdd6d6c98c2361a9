"""Parse, flatten and deduplicate nested listing records."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from terrace.functions.names import ColumnNames, normalized_name
from terrace.operators.columns import (
    flatten_nested,
    leaf_types,
    normalize_column_names,
    select_available,
)
from terrace.operators.loads import dedupe_first
from terrace.operators.records import flatten_json, parse_json_records
from terrace.plans.listings.settings import FIELDS, ListingsSettings
from terrace.sources.inputs import LISTING_RECORD_SCHEMA

# Deduplication keeps the first record per listing in this sort order.
LATEST_RECORD_ORDER = ["run_at desc", "record_no"]


def flatten_listings(records: DataFrame) -> DataFrame:
    """Flatten records to one column per leaf field and normalise the column names."""
    return normalize_column_names(flatten_nested(records))


def reorder_columns(listings: DataFrame) -> DataFrame:
    """Reorder the default fields to match the cleaned tables, leaving other columns in place."""
    columns = listings.columns
    ordered_fields = (name for name in FIELDS if name in columns)
    return select_available(
        listings, [next(ordered_fields) if name in FIELDS else name for name in columns]
    )


def get_latest_listings(records: DataFrame) -> DataFrame:
    """Return one flattened row per listing: its first record in the latest run that contains its id."""
    return dedupe_first(
        flatten_listings(records).filter("id IS NOT NULL"), "id", LATEST_RECORD_ORDER
    )


def clean_listings(
    listings: DataFrame,
    settings: ListingsSettings,
    keep_cols: Sequence[str],
    order_by: ColumnNames,
) -> DataFrame:
    """Select ``keep_cols`` and the configured fields, optionally deduplicating to the first full row per run and id."""
    selected = select_available(
        listings,
        list(dict.fromkeys([*keep_cols, *settings.fields])) if settings.fields else [],
    )
    if settings.deduplicate and "id" in selected.columns:
        return dedupe_first(selected, ["run_at", "id"], order_by)
    return selected


def get_declared_columns(fields: Sequence[str]) -> list[StructField]:
    """Return serving-table columns for the ``fields`` declared in the record schema (all if ``fields`` is empty)."""
    declared_types = {
        normalized_name(".".join(path)): (
            StringType() if isinstance(data_type, ArrayType) else data_type
        )
        for path, data_type in leaf_types(
            StructType.fromDDL(LISTING_RECORD_SCHEMA)
        ).items()
    }
    return [
        StructField(name, declared_types[name])
        for name in fields or declared_types
        if name in declared_types
    ]


def parse_listings(raw_records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``raw_json`` with flattened columns covering ``fields``, or all fields if none are given.

    Declared attributes use their schema type and are null on a type mismatch. Records are scanned only
    when undeclared fields are needed; those are read as strings to keep their type stable across runs.
    """
    schema = StructType.fromDDL(LISTING_RECORD_SCHEMA)
    declared_cols = [column.name for column in get_declared_columns(fields)]
    parsed = parse_json_records(
        raw_records,
        "raw_json",
        _prune_schema(schema, declared_cols),
        strict_text=["attributes"],
    )
    if len(declared_cols) == len(fields):
        return flatten_listings(parsed).drop("raw_json")
    return flatten_json(
        flatten_listings(parsed), "raw_json", skip=declared_cols, as_text=True
    )


def _prune_schema(
    schema: StructType, fields: Collection[str], prefix: str = ""
) -> StructType:
    """Prune a nested schema to the leaves whose flattened names are in ``fields``."""
    selected_fields = []
    for field in schema:
        name = prefix + normalized_name(field.name)
        if not isinstance(field.dataType, StructType):
            selected_fields += [field] if name in fields else []
        elif nested_schema := _prune_schema(field.dataType, fields, f"{name}_"):
            selected_fields.append(StructField(field.name, nested_schema))
    return StructType(selected_fields)
