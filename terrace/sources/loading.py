"""Apply the load operators to stored tables. Shared by batch and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from terrace.functions.names import ColumnNames, as_name_list
from terrace.operators.columns import serialize_nested
from terrace.operators.loads import (
    append_new_keys,
    assign_surrogate_keys,
    replace_by_key,
)
from terrace.sources.keyed import KeyedTable
from terrace.sources.versions import VersionedFolder

# ID of the load that seeds a new table with rows from a previous store.
SEED = "seed"


def insert_new_keys(
    table: VersionedFolder,
    batch: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames = (),
    run: str | None = None,
    load_id: str = "",
) -> int:
    """Append the rows selected by :func:`append_new_keys` and return the number inserted.

    If given, ``order_by`` must uniquely identify a row. New rows get a surrogate ``id`` in that order, continuing
    from the table's maximum. Replayed rows of a ``run`` are then also detected and skipped.
    """
    existing_df = table.read()
    order_cols = as_name_list(order_by)
    # Select and number rows using only their key columns, to avoid sorting or checkpointing the payload.
    candidates = (
        batch.select(
            *dict.fromkeys([*as_name_list(key), *as_name_list(run), *order_cols])
        )
        if order_cols
        else batch
    )
    new_df = append_new_keys(
        existing_df, candidates, key, run=run, spread_by=order_cols
    )
    if run and order_cols and any(version.load != SEED for version in table.current()):
        overlapping_runs = existing_df.filter(
            col(run) >= batch.agg(F.min(run)).scalar()
        )
        new_df = new_df.join(
            overlapping_runs.select(*order_cols), order_cols, "left_anti"
        )
    if order_cols:
        new_df = batch.join(
            assign_surrogate_keys(
                new_df.select(*order_cols), order_cols, _get_next_id(table)
            ),
            order_cols,
        )
    metrics = table.append(new_df.to(table.schema), load_id)
    return metrics["rows"] if metrics else 0


def upsert_batch(table: KeyedTable, batch: DataFrame, key: ColumnNames) -> None:
    """Upsert entire rows by key, serializing nested values as JSON strings. An empty batch is a no-op."""
    table.update(serialize_nested(batch), partial(replace_by_key, key=key))


def _get_next_id(table: VersionedFolder) -> int:
    """Return the next surrogate id. Ids increase with each write, so only the latest non-empty version is needed."""
    for version in reversed(table.current()):
        if (
            max_id_row := table.spark.read.schema("id bigint")
            .parquet(version.path)
            .orderBy(desc("id"))
            .first()
        ):
            return max_id_row.id + 1
    return 1
