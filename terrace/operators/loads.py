"""Incremental loads as pure functions that take a target table and a batch and return the rows to write."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from terrace.errors import DataQualityError
from terrace.functions.dates import MICROS_PER_HOUR, elapsed_micros
from terrace.functions.names import ColumnNames, as_name_list, quoted
from terrace.operators.columns import union_all
from terrace.operators.ranking import global_row_number, top_k_per_group
from terrace.operators.skew import SkewAwareLookup

MAX_AGE_HOURS = 24.0


def dedupe_first(df: DataFrame, keys: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Keep the first full row per key; null keys form one group. Duplicates are also dropped before the shuffle."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def append_new_keys(
    target: DataFrame,
    batch: DataFrame,
    key: ColumnNames,
    *,
    run: str | None = None,
    spread_by: ColumnNames = (),
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in ``target``. Duplicates are kept; null keys are dropped.

    With ``run``, the batch may contain several runs, and each key is taken from its earliest run.
    If ``target`` also has that column, a non-null value marks a partially loaded run, whose
    remaining rows are still accepted. ``spread_by`` names the columns used to salt hot keys and
    defaults to all batch columns.
    """
    keys = as_name_list(key)
    batch_with_run = batch.withColumn("_run", col(run) if run else lit(0))
    batch_keys = SkewAwareLookup(
        batch_with_run.groupBy(*keys).agg(F.expr("min(_run) AS _first_run")), keys
    )
    open_run = run if run in target.columns else "NULL"
    target_keys = target.selectExpr(
        *keys, f"{open_run} AS _open_run", f"{open_run} IS NULL AS _closed"
    )
    if batch_keys.is_small:
        # Pre-filter the target so that a small batch shuffles only the matching keys of a large table.
        target_keys = batch_keys.join(target_keys, "left_semi", spread_by=keys)

    grouped_keys = union_all(batch_keys.table, target_keys).groupBy(*keys)
    accepted_runs = (
        grouped_keys.agg(
            *[
                F.max(name).alias(name)
                for name in ("_first_run", "_open_run", "_closed")
            ]
        )
        .filter("_first_run IS NOT NULL AND _closed IS NOT TRUE")
        .selectExpr(*keys, "coalesce(_open_run, _first_run) AS _run")
    )
    new_rows = SkewAwareLookup(accepted_runs, [*keys, "_run"]).join(
        batch_with_run, "left_semi", spread_by=spread_by or batch.columns
    )
    return new_rows.select(*batch.columns)


def next_surrogate_key(target: DataFrame, name: str = "id") -> int:
    """Return the maximum surrogate key plus one, or 1 for an empty table."""
    return (target.agg(F.max(name)).first()[0] or 0) + 1


def assign_surrogate_keys(
    df: DataFrame, order_by: ColumnNames, start: int = 1, name: str = "id"
) -> DataFrame:
    """Add consecutive surrogate keys beginning at ``start``, in the given order."""
    return global_row_number(df, order_by, name, start=start)


def upsert(
    target: DataFrame, source: DataFrame, keys: ColumnNames, update_cols: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``source``, which must have one row per key, into ``target``.

    Matched rows take ``update_cols`` from the source, including nulls, and keep their other columns, such as
    the surrogate key. Inserted rows take every target column the source provides. Other rows are unchanged.

    Avoids a full outer join, which always shuffles the target. A small source shuffles only the target's keys.
    """
    keys = as_name_list(keys)
    source_values = source.select(
        *keys, struct(*map(quoted, update_cols)).alias("_new")
    )
    updates = {
        name: F.expr(f"if(_new IS NULL, {quoted(name)}, _new.{quoted(name)})")
        for name in update_cols
    }
    updated = target.join(source_values, keys, "left").withColumns(updates).drop("_new")
    inserted = source.join(target.select(*keys), keys, "left_anti")
    return union_all(updated, inserted).select(*map(quoted, target.columns))


def replace_by_key(target: DataFrame, source: DataFrame, key: ColumnNames) -> DataFrame:
    """Return ``target`` with full rows replaced or inserted from ``source``. Columns missing on a side become null."""
    keys = as_name_list(key)
    if missing := [name for name in keys if name not in source.columns]:
        raise DataQualityError(
            f"cannot replace rows by key: the batch has no column {', '.join(missing)}"
        )
    join_condition = [col(name).eqNullSafe(col(f"_new_{name}")) for name in keys]
    source_keys = source.selectExpr(*[f"{name} AS _new_{name}" for name in keys])
    return union_all(target.join(source_keys, join_condition, "left_anti"), source)


def audit_load(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    source: ColumnNames = (),
    loaded_at: str = "run_at",
) -> DataFrame:
    """Compute audit metrics for loading ``batch`` into ``target``, grouped by ``source`` and ``loaded_at``.

    ``received`` is the sum of ``without_key``, ``new_rows`` and ``known_rows``. ``new_keys`` and
    ``known_keys`` count distinct keys, and ``duplicates`` counts rows beyond the first per key. A key is
    known if it appears in the target or an earlier load for the same source.
    """
    source_cols = as_name_list(source)
    all_keys = union_all(
        batch.select(*source_cols, key, loaded_at), target.select(*source_cols, key)
    )
    # After aggregation, a key has at most one row per load. Target keys have a null load time and sort first.
    is_first_seen = (
        row_number().over(
            Window.partitionBy(*source_cols, key).orderBy(asc_nulls_first(loaded_at))
        )
        == 1
    )
    key_counts = (
        all_keys.groupBy(*source_cols, key, loaded_at)
        .count()
        .withColumn("new", when(isnotnull(key), is_first_seen))
    )
    metrics = {
        "received": "sum(count)",
        "without_key": "sum(if(new IS NULL, count, 0))",
        "new_rows": "sum(if(new, count, 0))",
        "known_rows": "sum(if(NOT new, count, 0))",
        "new_keys": "count_if(new)",
        "known_keys": "count_if(NOT new)",
        "duplicates": "sum(if(new IS NULL, 0, count - 1))",
    }
    loads = key_counts.filter(isnotnull(loaded_at)).groupBy(*source_cols, loaded_at)
    return loads.agg(*[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()])


def check_freshness(
    df: DataFrame,
    group: ColumnNames,
    ts_col: str,
    as_of: datetime | Column,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Return each group's latest timestamp (``latest_at``), its ``age_hours`` at ``as_of``, and a ``status``.

    The status is ``missing`` with no timestamp, ``stale`` if the age exceeds ``max_age_hours``, else ``fresh``.
    """
    latest = F.max(ts_col)
    age = elapsed_micros(col("latest_at"), lit(as_of)) / MICROS_PER_HOUR
    status = (
        when(isnull("latest_at"), "missing")
        .when(age > max_age_hours, "stale")
        .otherwise("fresh")
    )
    return (
        df.groupBy(*as_name_list(group))
        .agg(latest.alias("latest_at"))
        .withColumns({"age_hours": age, "status": status})
    )
