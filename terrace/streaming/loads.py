"""Streaming versions of the incremental loads.

Each load processes the available files and returns, or keeps polling if ``every`` sets a trigger interval
(such as ``"1 minute"``). Micro-batches are published under their batch ID, so replays after a restart are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from terrace.errors import MissingSourceError
from terrace.functions.names import ColumnNames
from terrace.paths import StoragePath
from terrace.runtime import scratch_scope, stage
from terrace.sources.keyed import MergingTable
from terrace.sources.loading import insert_new_keys
from terrace.sources.versions import VersionedFolder


def run_batches(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> None:
    """Call ``write_batch(batch_df, load_id)`` for each micro-batch. The load ID is stable across replays."""

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID, which is stored in the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"batch-{batch_id}-of-{query_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=checkpoint).awaitTermination()


def stream_append_new_keys(
    stream_df: DataFrame,
    target: VersionedFolder,
    key: ColumnNames,
    checkpoint: str,
    *,
    order_by: ColumnNames = (),
    run: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append rows with new keys using :func:`insert_new_keys` and return the target table."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        insert_new_keys(target, stage(batch_df)[0], key, order_by, run, load_id)

    run_batches(stream_df, checkpoint, write_batch, every)
    return target.read()


def stream_upsert(
    stream_df: DataFrame,
    target: MergingTable,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch into a keyed table using its merge strategy and return the table."""
    require_checkpoint(target, checkpoint)
    run_batches(stream_df, checkpoint, target.merge, every)
    return target.read()


def require_checkpoint(target: MergingTable, checkpoint: str) -> None:
    """Raise if the target has running totals but the checkpoint is missing, to prevent double counting."""
    if (
        target.counts_repeats
        and target.table.loads()
        and not StoragePath(target.table.spark, checkpoint).exists()
    ):
        raise MissingSourceError(
            f"without its checkpoint {checkpoint}, the job would count every landed row again"
        )


def deduplicate_across_batches(
    batch_df: DataFrame, seen: VersionedFolder, key: str, period_col: str, load_id: str
) -> DataFrame:
    """Return distinct rows not in any earlier batch and record them in ``seen``. A replay returns the same rows.

    Rows with the same ``key`` must be exact duplicates. Unlike in Spark's streaming deduplication, duplicates
    are combined map-side before the shuffle. ``seen`` is partitioned by ``period_col``, such as the received date,
    and each batch reads only the partitions for its own periods.
    """
    with scratch_scope():
        new_df, partition = batch_df.distinct(), col(period_col).cast("string")
        if seen.current():
            new_df, metrics = stage(new_df, periods=collect_set(partition))
            new_df = new_df.join(
                seen.read_partitions(metrics["periods"]).select(key), key, "left_anti"
            )
        seen.append(new_df.hint("rebalance", period_col), load_id, partition=partition)
    return seen.read(load_id)
