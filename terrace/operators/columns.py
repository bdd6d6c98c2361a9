"""Schema and column transformations. None of these trigger an action or a shuffle."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from terrace.errors import DataQualityError
from terrace.functions.documents import LOSSLESS_JSON_OPTIONS
from terrace.functions.names import normalized_name, quoted

log = logging.getLogger(__name__)


def leaf_types(schema: StructType) -> dict[tuple[str, ...], DataType]:
    """Return the type of every non-struct field, keyed by path and in schema order."""
    leaves = {}
    for field in schema:
        field_leaves = (
            leaf_types(field.dataType)
            if isinstance(field.dataType, StructType)
            else {(): field.dataType}
        )
        leaves |= {
            (field.name, *path): data_type for path, data_type in field_leaves.items()
        }
    return leaves


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten structs to one column per leaf, named by path. Arrays are not exploded; null structs yield nulls."""
    paths = list(leaf_types(df.schema))
    names = _require_unique_names([sep.join(path) for path in paths])
    return df.selectExpr(
        *[
            f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
            for path, name in zip(paths, names)
        ]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace dots and spaces with underscores. Raise if the new names collide."""
    return df.toDF(
        *_require_unique_names([normalized_name(name) for name in df.columns])
    )


def select_available(
    df: DataFrame, fields: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Select ``fields`` in order (all columns if empty), excluding ``drop``. Skip missing fields with a warning."""
    available = df.columns
    if missing := [name for name in fields if name not in available]:
        log.warning("configured fields are missing: %s", ", ".join(missing))
    return df.select(
        *[
            quoted(name)
            for name in fields or available
            if name in available and name not in drop
        ]
    )


def ensure_columns(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Add each missing column of ``expected`` (name to type) as nulls, with a warning."""
    missing = [name for name in expected if name not in df.columns]
    if not missing:
        return df
    log.warning("expected columns are missing and read as null: %s", ", ".join(missing))
    return df.withColumns({name: lit(None).cast(expected[name]) for name in missing})


def serialize_nested(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON for sinks that only support scalars. Nulls are preserved."""
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    return df.withColumns(
        {name: to_json(quoted(name), LOSSLESS_JSON_OPTIONS) for name in nested_cols}
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Apply :func:`union_all`, prepending a column that identifies each row's source table."""
    return union_all(
        *[df.select(lit(label).alias(name), "*") for label, df in tables.items()]
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Predicate pushdown inlines a projected expression into the filter, so a document would be
    parsed again for every reference. Spark does not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def _require_unique_names(names: list[str]) -> list[str]:
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise DataQualityError(
            f"different fields get the same column name: {', '.join(duplicates)}"
        )
    return names
