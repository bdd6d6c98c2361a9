"""Flow matrices. Long format (one row per cell) is used for computation and wide format for display."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_list,
    explode,
    expr,
    inline,
    sort_array,
    struct,
)

from terrace.errors import SizeLimitError
from terrace.functions.names import ColumnNames, as_name_list
from terrace.functions.values import collection_literal
from terrace.operators.joins import densify
from terrace.runtime import checkpoint_and_coalesce

MAX_WIDE_LABELS = 5_000
_ITERATIONS_PER_PLAN = 5


def flow_counts(
    df: DataFrame,
    origin: str = "origin",
    destination: str = "destination",
    by: ColumnNames = (),
) -> DataFrame:
    """Count ``trips`` per observed origin-destination pair and ``by`` group. Rows with a null key are excluded."""
    keys = [*as_name_list(by), origin, destination]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return df.filter(keys_not_null).groupBy(*keys).agg(expr("count(*) AS trips"))


def collect_sorted_labels(labels: DataFrame, max_labels: int = MAX_WIDE_LABELS) -> list:
    """Collect a single column of distinct labels as a sorted list. Raise if there are more than ``max_labels``."""
    collected = [label for (label,) in labels.take(max_labels + 1)]
    if len(collected) > max_labels:
        raise SizeLimitError(
            f"{labels.columns[0]} has over {max_labels} labels; raise the bound or keep the long form"
        )
    return sorted(collected)


def pivot_matrix(
    long_df: DataFrame,
    row: str,
    col: str,
    value: str,
    labels: Sequence[str],
    zero_diagonal: bool = True,
) -> DataFrame:
    """Pivot to a square matrix of summed values: ``row``, then one column per label, with both axes sorted.

    Empty cells are filled with 0, and cells outside ``labels`` are dropped.
    """
    labels = sorted(set(labels))
    if zero_diagonal:
        long_df = long_df.filter(F.col(row) != F.col(col))
    axis = collection_literal(labels, "array<string>")
    grid = (
        long_df.sparkSession.tvf.explode(axis)
        .toDF(row)
        .withColumn(col, explode(axis))
        .repartition(row)
    )
    cells = densify(
        long_df.groupBy(row, col).agg(F.sum(value).alias("_sum")), grid, [row, col]
    )
    # Keep each matrix row as an array until the final projection. Spark's pivot is slow to plan with many
    # labels, and distinct labels may collide as column identifiers.
    matrix_rows = cells.groupBy(row).agg(
        sort_array(collect_list(struct(col, "_sum")))["_sum"].alias("_line")
    )
    columns = [f"_line[{position}]" for position in range(len(labels))]
    return matrix_rows.orderBy(row).selectExpr(row, *columns).toDF(row, *labels)


def unpivot_matrix(wide_df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Unpivot the output of :func:`pivot_matrix` to one row per cell, including zeros."""
    labels = wide_df.columns[1:]
    positional_cols = [f"_{position}" for position in range(len(labels))]
    values = (
        array(*positional_cols) if labels else collection_literal([], "array<bigint>")
    )
    cells = arrays_zip(collection_literal(labels, "array<string>"), values)
    return (
        wide_df.toDF(row, *positional_cols)
        .select(row, inline(cells))
        .toDF(row, col, value)
    )


def balance_matrix(
    cells: DataFrame,
    row: str,
    col: str,
    value: str,
    row_target: str,
    col_target: str,
    iterations: int,
) -> DataFrame:
    """Apply iterative proportional fitting, scaling rows and then columns to their targets in each iteration.

    ``cells`` has one row per cell and includes both targets. All-zero rows and columns are unchanged. A window
    partition holds at most one matrix row or column, regardless of skew in the underlying events.
    """
    other_cols = [name for name in cells.columns if name != value]
    scale_exprs = [
        f"{value} * coalesce(try_divide({target}, sum({value}) OVER (PARTITION BY {axis})), 1) AS {value}"
        for axis, target in ((row, row_target), (col, col_target))
    ]
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            cells = checkpoint_and_coalesce(cells)
        for scale_expr in scale_exprs:
            cells = cells.selectExpr(*other_cols, scale_expr)
    return cells
