"""Scan validation and upload delay metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, first, isnotnull

from terrace.functions.dates import utc_date
from terrace.operators.measures import share_within
from terrace.operators.skew import repeat_rows
from terrace.plans.flows.matrix import filter_known_zones, with_zone_column

REJECTION_REASONS = ("null_zone", "unknown_zone", "duplicate_scan", "same_zone")


def validate_trips(
    trips: DataFrame,
    zones: DataFrame,
    scan_key: str = "scan_id",
    ticket_key: str = "ticket_id",
) -> DataFrame:
    """Return one row per scan with its number of ``copies`` and ``status``: ``valid`` or the first rejection reason.

    Rows with the same ``scan_key`` must be identical. Among a ticket's scans between known zones, all but
    the one with the lowest key are duplicates. That scan is found by aggregation and joined back on
    ``scan_key``, so neither frequently scanned tickets nor frequently redelivered scans cause task skew.
    """
    first_value_exprs = [
        first(name).alias(name) for name in trips.columns if name != scan_key
    ]
    scans = trips.groupBy(scan_key).agg(count("*").alias("copies"), *first_value_exprs)
    by_ticket = (
        filter_known_zones(trips, zones)
        .filter(isnotnull(ticket_key))
        .groupBy(ticket_key)
    )
    first_scans = by_ticket.agg(F.min(scan_key).alias(scan_key)).selectExpr(
        scan_key, "true AS is_first"
    )
    status_expr = f"""
        CASE
            WHEN origin IS NULL OR destination IS NULL THEN 'null_zone'
            WHEN origin_listed IS NULL OR destination_listed IS NULL THEN 'unknown_zone'
            WHEN {ticket_key} IS NOT NULL AND is_first IS NULL THEN 'duplicate_scan'
            WHEN origin = destination THEN 'same_zone'
            ELSE 'valid'
        END AS status
    """
    flagged = with_zone_column(
        scans.join(first_scans, scan_key, "left"), zones, "true", "listed"
    )
    return flagged.selectExpr(*trips.columns, "copies", status_expr)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return one row per valid scan."""
    return validated.filter("status = 'valid'").drop("copies", "status")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected input rows with their ``reason``: invalid scans and the extra copies of any scan."""
    # Pass ``copies`` unmodified, so the filter for large counts can use file statistics for data skipping.
    expanded = repeat_rows(
        validated.filter("status != 'valid' OR copies > 1"), "copies", "_copy"
    )
    expanded = expanded.withColumn(
        "status", expr("if(_copy = 1, status, 'repeated_row')")
    )
    return (
        expanded.filter("status != 'valid'")
        .drop("copies", "_copy")
        .withColumnRenamed("status", "reason")
    )


def upload_delays(trips: DataFrame) -> DataFrame:
    """Return row counts and percentages per channel, by the delay in UTC days between travel and receipt.

    Rows with a null ``started_at`` are excluded, and null channels are counted as ``unknown``.
    """
    delay = datediff(utc_date(col("received_at")), utc_date(col("started_at")))
    shares = share_within(
        trips.fillna({"channel": "unknown"}).withColumn("delay", delay),
        "channel",
        "delay",
        "delay",
    )
    return shares.selectExpr(
        "period AS channel", "value AS days_late", "count AS row_count", "percentage"
    )
