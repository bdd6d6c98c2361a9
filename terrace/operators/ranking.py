"""Rank, row number and top-k operators that never process a whole table or large group in a single task.

An unpartitioned window sorts in a single task. These operators range-partition the table with Spark's
distributed sort instead, number the rows within each partition, and derive offsets from one summary row
per partition. Ties and groups may span any number of partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    max_by,
    min_by,
    row_number,
    sha2,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from terrace.functions.documents import LOSSLESS_JSON_OPTIONS
from terrace.functions.names import (
    ColumnNames,
    as_name_list,
    quoted,
    parse_sort_keys,
    get_sort_column_names,
)
from terrace.functions.values import collection_literal
from terrace.runtime import ROWS_PER_TASK, checkpoint_with_metrics

# The lower 33 bits of monotonically_increasing_id() hold the 0-based row index within the partition.
_INDEX_IN_PARTITION_SQL = f"monotonically_increasing_id() & {2**33 - 1}"


def global_row_number(
    df: DataFrame,
    order_by: ColumnNames,
    name: str = "row_number",
    *,
    partition_by: ColumnNames = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, globally or per group. End ``order_by`` with a unique key."""
    group_keys = as_name_list(partition_by)
    table = _RangePartitionedTable(
        df, parse_sort_keys([*group_keys, *as_name_list(order_by)]), group_keys
    )
    row_index = (
        table.rows_before() - table.rows_before_run()
        if group_keys
        else table.rows_before()
    )
    return table.with_column(name, row_index + start)


def global_rank(df: DataFrame, order_by: ColumnNames, name: str = "rank") -> DataFrame:
    """Add a 1-based global rank. As with SQL ``RANK``, ties share a rank and leave gaps."""
    # Break ties by row hash so that a skewed value can spread across several partitions.
    table = _RangePartitionedTable(
        df,
        [*parse_sort_keys(order_by), xxhash64(*map(quoted, df.columns))],
        get_sort_column_names(order_by),
    )
    return table.with_column(name, table.rows_before_run() + 1)


def exclusive_running_sum(
    df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    value_col: str,
    name: str = "before",
) -> DataFrame:
    """Add the sum of ``value_col`` over each group's preceding rows. ``order_col`` must be a unique 32-bit integer.

    Each group is summed within blocks and then across block totals, so no window exceeds 65,536 rows.
    """
    block_keys = [*as_name_list(keys), "_block"]
    blocks_df = df.withColumn("_block", shiftright(order_col, 16))
    totals_df = blocks_df.groupBy(*block_keys).agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        *block_keys,
        _exclusive_prefix_sum("_total", as_name_list(keys), "_block").alias("_start"),
    )
    running_sum = col("_start") + _exclusive_prefix_sum(
        value_col, block_keys, order_col
    )
    return (
        blocks_df.join(offsets_df.hint("merge"), block_keys)
        .withColumn(name, running_sum)
        .drop("_block", "_start")
    )


def rank_by_count(
    df: DataFrame, keys: ColumnNames, count_col: str = "*", name: str = "rank"
) -> DataFrame:
    """Return each group's ``count`` of rows or non-null ``count_col`` values, ranked in descending order."""
    return global_rank(
        df.groupBy(*as_name_list(keys)).agg(count(count_col).alias("count")),
        "count desc",
        name,
    )


def paginate(
    df: DataFrame,
    order_by: ColumnNames,
    limit: int | None = None,
    offset: int = 0,
    name: str = "place",
) -> DataFrame:
    """Sort, skip ``offset`` rows and return the next ``limit`` (all if None), with their 1-based global positions."""
    if offset < 0 or (limit is not None and limit < 0):
        raise ValueError("offset and limit cannot be negative")
    row_num = col(name)
    if limit is None:
        return global_row_number(df, order_by, name).filter(row_num > offset)
    if offset + limit > ROWS_PER_TASK:
        return global_row_number(df, order_by, name).filter(
            row_num.between(offset + 1, offset + limit)
        )
    order = parse_sort_keys(order_by)
    head_df = df.orderBy(*order).limit(offset + limit)
    return head_df.withColumn(
        name, row_number().over(Window.orderBy(*order)).cast("bigint")
    ).filter(row_num > offset)


def top_k(
    df: DataFrame, by: str, k: int = 15, tie_break: ColumnNames = ()
) -> DataFrame:
    """Return the ``k`` rows with the largest ``by`` values and their ``place``. Ties beyond ``k`` are dropped."""
    return paginate(df, [f"{by} desc", *as_name_list(tie_break)], k)


def top_k_per_group(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based positions. Null keys form their own group.

    For small ``k``, Spark applies the group limit before the shuffle, so a hot key contributes at most
    ``k`` rows per input partition. For larger ``k``, all rows are numbered using range partitioning.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*as_name_list(keys)).orderBy(
            *parse_sort_keys(order_by)
        )
        numbered_df = df.withColumn(name, row_number().over(window))
    else:
        numbered_df = global_row_number(df, order_by, name, partition_by=keys)
    return numbered_df.filter(col(name) <= k)


class _RangePartitionedTable:
    """A sorted, range-partitioned table. A *run* is a sequence of consecutive rows with equal ``run_keys``."""

    def __init__(self, df: DataFrame, order: list[Column], run_keys: list[str]):
        sorted_df = df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_INDEX_IN_PARTITION_SQL} AS _index",
        )
        # Partition bounds are sampled, so the summary and the result must read the same checkpointed sort.
        self._rows, metrics = checkpoint_with_metrics(sorted_df, last=F.max("_range"))
        self._run_keys = run_keys
        self._offsets, self._first_run_offsets = (
            self._summarise(metrics["last"]) if metrics["last"] else ([0], [0])
        )

    def rows_before(self) -> Column:
        """Return an expression for the number of rows preceding the current row."""
        return _lookup_by_range(self._offsets) + col("_index")

    def rows_before_run(self) -> Column:
        """Return an expression for the number of rows preceding the current row's run."""
        run_start = F.min("_index").over(Window.partitionBy("_range", *self._run_keys))
        return when(
            run_start == 0, _lookup_by_range(self._first_run_offsets)
        ).otherwise(_lookup_by_range(self._offsets) + run_start)

    def with_column(self, name: str, value: Column) -> DataFrame:
        """Add a column derived from the row offsets and drop the helper columns."""
        return self._rows.withColumn(name, value).drop("_range", "_index")

    def _summarise(self, last_partition_id: int) -> tuple[list[int], list[int]]:
        """Compute the global row offsets of each partition and of the run that contains its first row."""
        key_hash = sha2(to_json(struct(*self._run_keys), LOSSLESS_JSON_OPTIONS), 256)
        runs_df = self._rows.groupBy("_range", *self._run_keys).agg(
            F.min("_index").alias("_first"), count("*").alias("_size")
        )
        summary_df = runs_df.groupBy("_range").agg(
            F.sum("_size"),
            min_by(key_hash, "_first"),
            max_by(key_hash, "_first"),
            F.max("_first"),
        )
        offsets = [0] * (last_partition_id + 1)
        first_run_offsets = [0] * (last_partition_id + 1)
        total = 0
        current_run = None
        current_run_offset = 0
        for partition_id, row_count, first_run, last_run, last_run_index in sorted(
            summary_df.collect()
        ):
            offsets[partition_id] = total
            first_run_offsets[partition_id] = (
                current_run_offset if first_run == current_run else total
            )
            current_run = last_run
            current_run_offset = (
                total + last_run_index
                if last_run_index
                else first_run_offsets[partition_id]
            )
            total += row_count
        return offsets, first_run_offsets


def _exclusive_prefix_sum(value_col: str, keys: list[str], order: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*keys).orderBy(order)) - col(
        value_col
    )


def _lookup_by_range(values: list[int]) -> Column:
    return get(collection_literal(values, "array<bigint>"), "_range")
