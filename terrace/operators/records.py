"""Conversions between JSON records and typed rows."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from terrace.errors import SizeLimitError
from terrace.functions import documents
from terrace.functions.names import (
    ColumnNames,
    as_name_list,
    normalized_name,
    normalized_path,
    quoted,
)
from terrace.operators.columns import with_column_evaluated_once

MAX_INFERRED_COLUMNS = 10_000
_KEY_SEPARATOR = "\x1f"

# Maps the JSON types observed in a field to a column type. Any other combination falls back to string.
_INFERRED_TYPES = (
    ({"BOOLEAN"}, "boolean"),
    ({"BIGINT"}, "bigint"),
    ({"BIGINT", "DECIMAL", "DOUBLE"}, "double"),
    ({"ARRAY"}, "array<string>"),
)


def raw_envelope(df: DataFrame, key: str, ingested_at: datetime | Column) -> DataFrame:
    """Wrap each row as ``source_id``, ``raw_json`` (the whole row, null fields included) and ``ingested_at``."""
    return df.select(
        F.col(key).alias("source_id"),
        to_json(struct("*"), documents.LOSSLESS_JSON_OPTIONS).alias("raw_json"),
        lit(ingested_at).alias("ingested_at"),
    )


def parse_json_records(
    df: DataFrame,
    col: str,
    schema: StructType | str,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, Any] | None = None,
    *,
    strict_text: Collection[str] = (),
    readable: str | None = None,
) -> DataFrame:
    """Parse the JSON string in ``col``, adding one typed column per field of ``schema``. No rows are dropped.

    A field is set to null, or its default, if it is missing, null or of the wrong JSON type (such as a quoted
    number), or if the input is not a single well-formed JSON object. ``readable`` names an optional flag column
    that is false in that last case. String fields accept any value verbatim, except for the fields in
    ``strict_text`` and their nested fields. ``defaults`` is keyed by column name after applying ``renames``.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    variant_schema, typed_columns = StructType(), {}
    for field in fields:
        strict = field.name in strict_text
        variant_schema.add(
            field.name, documents.to_variant_schema(field.dataType, strict)
        )
        name = (renames or {}).get(field.name, field.name)
        typed_columns[name] = expr(
            documents.strict_cast_sql(
                f"_record.{quoted(field.name)}", field.dataType, strict
            )
        )
    for name, default in (defaults or {}).items():
        typed_columns[name] = coalesce(typed_columns[name], lit(default))
    if readable:
        typed_columns[readable] = isnotnull("_record")
    parsed_df = with_column_evaluated_once(
        df, "_record", documents.parse_json_fields(col, variant_schema)
    )
    return parsed_df.withColumns(typed_columns).drop("_record")


def explode_bridge(
    df: DataFrame,
    parent_key: str,
    array_col: str,
    child_path: str,
    child_key: str = "child_id",
) -> DataFrame:
    """Build a bridge table of distinct, non-null parent-child pairs from ``child_path`` in each array element."""
    children = explode_outer(F.col(f"{array_col}.{child_path}")).alias(child_key)
    return df.select(parent_key, children).dropna().distinct()


def count_json_fields(df: DataFrame, col: str, by: ColumnNames = ()) -> DataFrame:
    """Count the ``records`` that have a value for each ``field``, a normalized JSON path at any depth."""
    paths = array_distinct(
        transform(documents.extract_json_paths(col), normalized_path)
    )
    fields_df = df.select(*as_name_list(by), explode(paths).alias("field"))
    return fields_df.groupBy(*as_name_list(by), "field").agg(
        count("*").alias("records")
    )


def flatten_json(
    df: DataFrame,
    col: str,
    skip: Collection[str] = (),
    as_text: bool = False,
    max_columns: int = MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Replace a JSON string column with one column per field found in any record, sorted by name.

    The schema is inferred from a full scan, not a sample. Keys that normalize to the same name are coalesced
    into one column. Names that collide with existing columns get an underscore suffix, and names in ``skip``
    are excluded. With ``as_text``, every field is read as a string. Field names are collected to the driver,
    so exceeding ``max_columns`` raises ``SizeLimitError``.
    """
    columns = {name: quoted(name) for name in df.columns if name != col}
    for name, paths, json_types in _discover_fields(df, col, max_columns):
        if name in skip:
            continue
        compatible_types = [
            data_type
            for allowed, data_type in _INFERRED_TYPES
            if json_types and json_types <= allowed
        ]
        data_type = (
            compatible_types[0] if compatible_types and not as_text else "string"
        )
        values_sql = ", ".join(
            documents.get_leaf_sql("_document", keys, data_type) for keys in paths
        )
        while name in map(str.lower, columns):
            name += "_"
        columns[name] = f"coalesce({values_sql}) AS value"
    parsed_df = with_column_evaluated_once(
        df, "_document", expr(documents.parse_variant_sql(col))
    )
    return parsed_df.selectExpr(*columns.values()).toDF(*columns)


def _discover_fields(
    df: DataFrame, col: str, limit: int
) -> Iterator[tuple[str, Sequence[Sequence[str]], set[str]]]:
    """Yield each inferred column name with its key paths and observed JSON types."""
    path_rows = (
        df.select(inline(documents.extract_json_leaves(col, _KEY_SEPARATOR)))
        .distinct()
        .groupBy("path")
        .agg(collect_set(regexp_extract("kind", "^[A-Z]+", 0)))
        .take(limit + 1)
    )
    if len(path_rows) > limit:
        raise SizeLimitError(
            f"{col} has over {limit} fields; raise the bound or list them with field_counts"
        )
    leaves = {
        tuple(path.split(_KEY_SEPARATOR)): set(types) - {"VOID"}
        for path, types in path_rows
    }
    # An object that is null in some records does not get its own column.
    parents = {keys[:depth] for keys in leaves for depth in range(len(keys))}
    sorted_fields = sorted(
        (normalized_name(".".join(keys)), keys, types)
        for keys, types in leaves.items()
        if types or keys not in parents
    )
    for name, fields in groupby(sorted_fields, itemgetter(0)):
        _, paths, types = zip(*fields)
        yield name, paths, set().union(*types)
