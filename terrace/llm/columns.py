"""Column expressions shared by several operators."""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    struct,
    translate,
    when,
    xxhash64,
)

from terrace.functions.names import quoted


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes different texts with a duplicate or null id."""
    # Keep all fields nullable to match the stored schema. Otherwise, joining to stored keys needs a cast and a shuffle.
    id_is_null = when(isnull(id_col), True)
    content_hash = when(isnotnull(text_col), xxhash64(text_col))
    return struct(
        id_is_null.alias("no_id"),
        col(id_col).alias("doc_id"),
        content_hash.alias("content"),
    )


def wrap_row_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    row_struct = struct(*map(quoted, df.columns)).alias("row")
    return df.select(
        row_struct, *(column.alias(name) for name, column in columns.items())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_tasks(df: DataFrame, num_tasks: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions, capped at the session's shuffle partition count.

    Use this when the size of the rows in bytes does not reflect the cost of processing them.
    """
    return df.repartition(
        max(1, min(ceil(num_tasks), get_shuffle_partitions(df))), *keys
    )
