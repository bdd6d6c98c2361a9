"""Expressions for literals, code lookups, binning and numeric coercion."""

import json
from collections.abc import Mapping, Sequence
from math import inf
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    schema_of_variant,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StringType, VariantType

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``F.lit`` would need one expression and JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def code_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label by exact match, returning null if not found."""
    return try_element_at(collection_literal(dict(labels), "map<string, string>"), code)


def band_label(value: Column, bands: Sequence[tuple[float, str]]) -> Column:
    """Return the label of the first ``(upper_bound, label)`` whose bound exceeds the value; null for null or NaN."""
    return coalesce(*[when(value < upper_bound, label) for upper_bound, label in bands])


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage on a 0 to 100 scale, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def to_finite_number(value: Column, data_type: DataType) -> Column:
    """Cast numbers, decimal strings and booleans (as 0 or 1) to finite doubles. Anything else becomes null."""
    number = value.try_cast("double")
    if isinstance(data_type, StringType):
        number = when(value.rlike(_DECIMAL_PATTERN), number)
    elif isinstance(data_type, VariantType):
        is_string = schema_of_variant(value) == "STRING"
        number = when(
            ~is_string | value.try_cast("string").rlike(_DECIMAL_PATTERN), number
        )
    return when(F.abs(number) < inf, number)
