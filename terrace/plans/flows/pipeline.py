"""Flow jobs that write output: the CSV export, the validated matrix and the daily counts."""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from terrace.functions.dates import utc_date
from terrace.operators.filters import drop_self_loops
from terrace.plans.flows.matrix import OD_KEYS, zero_fill_matrix, count_trips_by_pair
from terrace.plans.flows.validation import (
    REJECTION_REASONS,
    get_rejected_rows,
    get_valid_rows,
    validate_trips,
)
from terrace.runtime import (
    checkpoint_with_metrics,
    run_concurrently,
    scratch_scope,
    staged,
)
from terrace.sources.files import csv_export
from terrace.sources.keyed import KeyedTable, MergingTable
from terrace.sources.matrix_file import TEXT_LINES, format_matrix_lines
from terrace.sources.runs import Run
from terrace.sources.warehouse import Warehouse, materialize
from terrace.streaming.loads import require_checkpoint, run_batches

log = logging.getLogger(__name__)


@scratch_scope()
def export_matrix(
    trips: DataFrame, zones: DataFrame, trips_path: str, matrix_path: str
) -> list[str]:
    """Overwrite the CSV exports of the raw trips and the wide matrix, and return their two plain directory paths."""

    def write_matrix() -> str:
        pairs, metrics = checkpoint_with_metrics(
            trips.groupBy(*OD_KEYS).agg(expr("count(*) AS trips")),
            raw=expr("coalesce(sum(trips), 0)"),
            cleaned=expr("coalesce(sum(if(origin != destination, trips, 0)), 0)"),
        )
        log.info(
            "of %(raw)d raw trips, %(cleaned)d remain without same-zone and zoneless ones",
            metrics,
        )
        return csv_export(
            format_matrix_lines(zero_fill_matrix(drop_self_loops(pairs), zones)),
            matrix_path,
            TEXT_LINES,
        ).path

    return run_concurrently(
        trips.sparkSession, lambda: csv_export(trips, trips_path).path, write_matrix
    )


@scratch_scope()
def build_validated_matrix(
    trips: DataFrame, zones: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write valid and quarantined trips to separate tables, and return the matrix of valid and ``rejected`` counts."""
    metric_exprs = {
        status: expr(f"count_if(status = '{status}')")
        for status in ("valid", *REJECTION_REASONS)
    }
    metric_exprs["repeated_row"] = expr("coalesce(sum(copies - 1), 0)")
    with staged(validate_trips(trips, zones), **metric_exprs) as (validated, metrics):
        cells = validated.groupBy(*OD_KEYS).agg(
            metric_exprs["valid"].alias("trips"),
            (F.sum("copies") - metric_exprs["valid"]).alias("rejected"),
        )
        matrix, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                zero_fill_matrix(cells, zones), warehouse, "report", "validated_matrix"
            ),
            lambda: materialize(
                get_valid_rows(validated), warehouse, "clean", "valid_trips"
            ),
            lambda: materialize(
                get_rejected_rows(validated), warehouse, "clean", "quarantined_trips"
            ),
        )

    reason_counts = {
        reason: metrics[reason] for reason in ("repeated_row", *REJECTION_REASONS)
    }
    valid = metrics["valid"]
    rejected = sum(reason_counts.values())
    log.info(
        "of %d raw rows, %d are valid and %d quarantined: %s",
        valid + rejected,
        valid,
        rejected,
        reason_counts,
    )
    return matrix


def daily_flows(warehouse: Warehouse) -> MergingTable:
    """Open the table of trip counts per UTC day and pair. Each row records the last load that updated it."""
    schema = (
        "trip_date date, origin string, destination string, trips bigint, last_load int"
    )
    table = KeyedTable(
        warehouse, "report", "daily_flows", schema, partition=col("trip_date")
    )
    return MergingTable.of_totals(table, ["trip_date", *OD_KEYS], last_load=F.max)


def update_daily_counts(
    stream: DataFrame,
    zones: DataFrame,
    target: MergingTable,
    checkpoint: str,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Merge trip counts from newly landed files into the :func:`daily_flows` table, and return its contents.

    ``stream`` reads the files and ``checkpoint`` tracks which have been ingested, so each trip is counted once
    whenever it arrives. ``cutoffs`` only split the new trips into loads by ``received_at``. A load rewrites only
    the date partitions it updates, regardless of their age.
    """
    require_checkpoint(target, checkpoint)
    boundaries = sorted(set(map(Run.of, cutoffs)))
    received_at = col("received_at")

    def merge_batch(batch: DataFrame, batch_name: str) -> None:
        with_date = batch.withColumn("trip_date", utc_date(col("started_at")))
        for load_number, (start, end) in enumerate(
            pairwise([None, *boundaries, None]), 1
        ):
            load = with_date.filter(received_at >= start.at) if start else with_date
            load = load.filter(received_at < end.at) if end else load
            completed_loads = len(target.table.loads())
            # Record loads up to the last cutoff even when empty, to keep load numbers stable.
            if completed_loads < load_number <= len(boundaries) or not load.isEmpty():
                flows = count_trips_by_pair(load, zones, by="trip_date")
                target.merge(
                    flows.withColumn("last_load", lit(completed_loads + 1)),
                    f"{batch_name}-{load_number}",
                )

    run_batches(
        stream.select(*OD_KEYS, "started_at", "received_at"), checkpoint, merge_batch
    )
    return target.read()
