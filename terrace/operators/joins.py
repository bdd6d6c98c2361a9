"""Reporting joins: child counts per parent, membership flags and zero-filled grids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    count,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from terrace.functions.documents import LOSSLESS_JSON_OPTIONS
from terrace.functions.names import ColumnNames, as_name_list
from terrace.operators.ranking import global_row_number

# A domain within both limits (at most 4 MB) is inlined into the query plan as a literal.
_INLINE_ROWS = 2_048
_INLINE_ROW_BYTES = 2_048


def count_children(
    parent: DataFrame,
    child: DataFrame,
    on: ColumnNames,
    child_key: str,
    name: str = "count",
) -> DataFrame:
    """Add each parent's count of non-null ``child_key`` values, 0 if none. Orphaned child rows are ignored.

    Children are aggregated before the join, so a hot parent key contributes only one row.
    """
    return densify(
        child.groupBy(*as_name_list(on)).agg(count(child_key).alias(name)), parent, on
    )


def flag_membership(
    left: DataFrame, right: DataFrame, key: ColumnNames, name: str = "on_both"
) -> DataFrame:
    """Return each distinct key of ``left``, flagged ``Yes`` if it is in ``right``, else ``No``. Matching is null-safe."""
    keys = as_name_list(key)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            bool_or("_left").alias("_left"),
            when(bool_and("_left"), "No").otherwise("Yes").alias(name),
        )
        .filter("_left")
        .drop("_left")
    )


def densify(
    counts: DataFrame, domain: DataFrame, keys: ColumnNames, fill: int | float = 0
) -> DataFrame:
    """Left join ``domain`` to ``counts``. Missing counts become ``fill``, and keys outside the domain are dropped."""
    filled_cols = {
        name: coalesce(name, lit(fill))
        for name in counts.columns
        if name not in as_name_list(keys)
    }
    return domain.join(counts, as_name_list(keys), "left").withColumns(filled_cols)


def expand_over(df: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``df`` and ``domain``, for results that require a full grid.

    A small domain is inlined as a literal and exploded. A larger one is equi-joined on its
    row number, which distributes the output evenly and avoids a broadcast.
    """
    encoded = to_json(struct("*"), LOSSLESS_JSON_OPTIONS)
    head = domain.select(
        when(octet_length(encoded) <= _INLINE_ROW_BYTES, encoded)
    ).take(_INLINE_ROWS + 1)
    json_rows = [json_row for (json_row,) in head]
    if len(json_rows) <= _INLINE_ROWS and None not in json_rows:
        inlined = from_json(
            lit(f"[{','.join(json_rows)}]"),
            ArrayType(domain.schema),
            LOSSLESS_JSON_OPTIONS,
        )
        return df.select("*", inline(inlined))

    numbered_domain = global_row_number(domain, domain.columns, "_member")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expanded = df.withColumn("_members", lit(numbered_domain.count())).repartition(
        num_partitions
    )
    expanded = expanded.withColumn("_member", explode(sequence(lit(1), "_members")))
    return expanded.join(numbered_domain.hint("merge"), "_member").drop(
        "_member", "_members"
    )


def pair_grid(
    labels: DataFrame, first: str = "origin", second: str = "destination"
) -> DataFrame:
    """Return all ordered pairs, including self-pairs, from a single-column DataFrame of distinct labels."""
    return expand_over(labels.toDF(first), labels.toDF(second))
