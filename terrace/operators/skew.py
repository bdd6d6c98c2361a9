"""Joins and row expansion that keep partitions balanced when keys are skewed."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from terrace.functions.names import ColumnNames, as_name_list
from terrace.runtime import ROWS_PER_TASK, checkpoint_with_metrics

_HASH_ENTRY_BYTES = 32


class SkewAwareLookup:
    """A lookup table with one row per key, for joining to data that may have skewed keys.

    The table is checkpointed once and its size estimated. If it fits the session's broadcast threshold, it is
    broadcast to avoid a shuffle. Otherwise the join is salted, and each lookup row is replicated only for the
    salts that occur with its key: hot keys spread across all partitions without inflating rare keys.
    Finding those salts scans the left side's keys a second time, so checkpoint it if it is costly to compute.
    """

    def __init__(self, table: DataFrame, keys: ColumnNames):
        self.keys = as_name_list(keys)
        self.table, metrics = checkpoint_with_metrics(
            table, text=expr("sum(octet_length(string(struct(*))))")
        )
        self.rows = metrics["rows"]
        self.is_small = (
            metrics["text"] or 0
        ) + self.rows * _HASH_ENTRY_BYTES <= _get_broadcast_threshold(
            table.sparkSession
        )

    def join(
        self,
        rows: DataFrame,
        how: str,
        *,
        spread_by: ColumnNames,
        on: ColumnNames | None = None
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup table.

        ``spread_by`` names the columns hashed into the salt, which should vary within a key. ``on`` names
        the join keys in ``rows`` if they differ from those of the lookup table.
        """
        keys = as_name_list(on) or self.keys
        lookup_df = (
            self.table.withColumnsRenamed(dict(zip(self.keys, keys)))
            if on
            else self.table
        )
        if self.is_small:
            return rows.join(broadcast(lookup_df), keys, how)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = rows.withColumn(
            "_salt", pmod(xxhash64(*as_name_list(spread_by)), 4 * num_partitions)
        )
        salted_lookup_df = (
            salted_df.select(*keys, "_salt").distinct().join(lookup_df, keys)
        )
        return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def repeat_rows(df: DataFrame, times: str, name: str = "copy") -> DataFrame:
    """Repeat each row by the count in column ``times``, adding a 1-based copy number as ``name``.

    This is the inverse of a group-by count. Large counts are split into chunks expanded by separate tasks.
    """
    count, start = col(times), col("_start")
    low_count_df = df.filter(count.between(1, ROWS_PER_TASK)).withColumn(
        "_start", lit(1)
    )
    high_count_df = df.filter(count > ROWS_PER_TASK).withColumn(
        "_start", explode(sequence(lit(1), count, lit(ROWS_PER_TASK)))
    )
    # An explicit partition count stops AQE from coalescing chunks that look tiny until they are exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = low_count_df.unionByName(
        high_count_df.repartition(num_partitions, "_start", times)
    )
    copy_numbers = sequence(start, least(start + (ROWS_PER_TASK - 1), count))
    return chunks_df.withColumn(name, explode(copy_numbers)).drop("_start")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
