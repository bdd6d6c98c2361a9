"""The typed (silver) layer: one validated row per id, with a stable surrogate key."""

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    struct,
)

from terrace.functions.dates import parse_calendar_date
from terrace.functions.names import ColumnNames
from terrace.operators.columns import union_all
from terrace.operators.loads import (
    assign_surrogate_keys,
    dedupe_first,
    next_surrogate_key,
    upsert,
)
from terrace.operators.quality import require_key
from terrace.plans.catalog import records
from terrace.runtime import (
    coalesce_by_row_count,
    run_concurrently,
    scratch_scope,
    stage,
)
from terrace.sources.keyed import KeyedTable
from terrace.sources.loading import SEED
from terrace.sources.runs import PendingRuns
from terrace.sources.versions import VersionedFolder
from terrace.sources.warehouse import SnapshotTable, Warehouse, get_or_create_table

log = logging.getLogger(__name__)

BRIDGE_TABLE = "game_platforms"

_KEY_SCHEMA = "id bigint, source_id bigint"
TYPED_SCHEMAS = {
    "games": f"{_KEY_SCHEMA}, name string, rating double, ratings_count bigint, released date, updated_at timestamp",
    "genres": f"{_KEY_SCHEMA}, name string, slug string",
    "platforms": f"{_KEY_SCHEMA}, name string, slug string",
    BRIDGE_TABLE: "game_id bigint, platform_id bigint",
}

# Surrogate keys are dense and increasing, so with key ranges of this size, inserts touch only the last partition.
_IDS_PER_PARTITION = 2**24


class _Extent(NamedTuple):
    """A load's high watermark: the row count and maximum id of the raw rows processed so far."""

    rows: int
    highest_id: int

    @property
    def load(self) -> str:
        return f"raw-{self.rows}-{self.highest_id}"

    @classmethod
    def of_last_load(cls, table: VersionedFolder) -> "_Extent | None":
        load_ids = [
            version.load
            for version in table.history()
            if version.load.startswith("raw-")
        ]
        return cls(*map(int, load_ids[-1].split("-", 2)[1:])) if load_ids else None


@scratch_scope()
def load_typed(
    raw: DataFrame,
    kind: str,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    bridge: SnapshotTable | None = None,
) -> DataFrame:
    """Upsert the first raw record per id into the typed table, creating it if needed, and return the table.

    Only raw rows above the last load's watermark are parsed, unless late rows have arrived below it or that
    load was interrupted. New ids get sequential surrogate keys in raw row order, and written rows are stamped with
    ``loaded_at`` (default: now). A result with a duplicate or null key, or a null name, is not published.
    If ``bridge`` is given, the parsed game-platform pairs are written to it.
    """
    table = _open_typed_table(warehouse, kind, TYPED_SCHEMAS[kind])
    watermark = _Extent.of_last_load(table)
    if watermark and (bridge is None or _Extent.of_last_load(bridge) == watermark):
        total_rows, rows_up_to_watermark = raw.agg(
            count("*"), count_if(col("id") <= watermark.highest_id)
        ).first()
        if total_rows == rows_up_to_watermark == watermark.rows:
            return table.read()
        watermark = watermark if rows_up_to_watermark == watermark.rows else None
    else:
        watermark = None

    parsed_df, new_watermark = _parse_new_rows(
        raw, watermark, kind, ["platforms"] if bridge else []
    )
    deduped_df = records.build_typed_records(
        parsed_df, ("row_id", *records.KINDS[kind])
    )
    deduped_df = deduped_df.withColumn(
        "updated_at", lit(loaded_at) if loaded_at else current_timestamp()
    )

    def upsert_records() -> None:
        updates_df = _assign_surrogate_keys(
            (
                deduped_df.join(table.read(), "source_id", "left_anti")
                if watermark
                else deduped_df
            ),
            table,
            "row_id",
        )
        validate = partial(require_key, keys="source_id", not_null="name")
        table.update(
            updates_df.to(table.schema),
            _upsert_by_source_id,
            new_watermark.load,
            validate,
        )

    def update_bridge() -> None:
        if bridge and watermark:
            bridge.replace(
                records.game_platforms(parsed_df).union(bridge.read()).distinct(),
                new_watermark.load,
            )
        elif bridge:
            rebuild_bridge(parsed_df, bridge, new_watermark.load)

    run_concurrently(warehouse.spark, upsert_records, update_bridge)
    return coalesce_by_row_count(table.read(), new_watermark.rows)


def open_bridge(warehouse: Warehouse) -> SnapshotTable:
    """Open the game-platform bridge table, creating it if needed."""
    return get_or_create_table(
        warehouse, "clean", BRIDGE_TABLE, TYPED_SCHEMAS[BRIDGE_TABLE]
    )


def rebuild_bridge(
    parsed_games: DataFrame, bridge: SnapshotTable, load_id: str = ""
) -> DataFrame:
    """Overwrite the game-platform bridge table and return it."""
    if write_metrics := bridge.replace(records.game_platforms(parsed_games), load_id):
        log.info("the bridge holds %(rows)d game-platform pairs", write_metrics)
    return bridge.read()


@scratch_scope()
def apply_game_changes(
    pages: DataFrame, raw_games: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert new runs, late runs and runs with additional pages into the tracked games table, and return it.

    The table is seeded from the raw games, using their row ids as surrogate keys. Each game takes its first record
    from the latest run that contains it, regardless of page batching or arrival order. New games get keys in order
    of first appearance. All pending runs are loaded in a single write. This table tracks upstream changes and is
    separate from the one written by :func:`load_typed`, which keeps the first record per id.
    """
    lineage_schema = "run_at timestamp, page_id bigint, page_position int"
    table = _open_typed_table(
        warehouse, "tracked_games", f"{TYPED_SCHEMAS['games']}, {lineage_schema}"
    )

    def seed_table() -> None:
        if not table.history():
            deduped_df = records.to_typed(
                records.deduplicate_by_id(
                    records.parse_stored_records(raw_games, records.GAME_FIELDS)
                )
            )
            seed_df = deduped_df.withColumnsRenamed(
                {"row_id": "id", "ingested_at": "updated_at"}
            ).to(table.schema)
            table.update(seed_df, union_all, SEED)

    _, pending = run_concurrently(
        warehouse.spark,
        seed_table,
        lambda: PendingRuns(pages, "page_id", warehouse, "tracked_games"),
    )
    if pending:
        landed_df, _ = stage(
            records.extract_landed_games(pending.rows, records.GAME_FIELDS)
        )
        first_seen_df = landed_df.groupBy("source_id").agg(
            F.min(struct(*records.LANDING_ORDER)).alias("first_offer")
        )
        latest_df = records.to_typed(
            dedupe_first(landed_df, "source_id", records.LATEST_RUN_ORDER)
        )
        updates_df = _assign_surrogate_keys(
            latest_df.join(first_seen_df, "source_id"), table, "first_offer"
        )
        table.update(
            updates_df.withColumn("updated_at", col("run_at")).to(table.schema),
            _upsert_if_newer,
        )
        pending.mark_loaded()
    return table.read().drop(*records.LANDING_ORDER)


def build_export_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Return the first record per id in the export format.

    Unlike the typed tables, exports leave missing names null and accept only ``yyyy-MM-dd`` dates.
    """
    fields = records.KINDS[kind]
    deduped_df = records.deduplicate_by_id(
        records.parse_stored_records(raw, fields)
    ).select("source_id", *fields)
    return (
        deduped_df.withColumn("released", parse_calendar_date(col("released")))
        if "released" in fields
        else deduped_df
    )


def _open_typed_table(warehouse: Warehouse, name: str, schema: str) -> KeyedTable:
    return KeyedTable(
        warehouse, "clean", name, schema, partition=expr(f"id div {_IDS_PER_PARTITION}")
    )


def _parse_new_rows(
    raw: DataFrame, watermark: _Extent | None, kind: str, extra_fields: list[str]
) -> tuple[DataFrame, _Extent]:
    """Parse the raw rows above ``watermark`` once, log rejected row counts, and return the rows and new watermark."""
    pending_df = raw.filter(col("id") > watermark.highest_id) if watermark else raw
    parsed_df, metrics = stage(
        records.parse_stored_records(pending_df, (*records.KINDS[kind], *extra_fields)),
        highest=F.max("row_id"),
        unreadable=expr("count_if(NOT readable)"),
        without_id=expr("count_if(readable AND source_id IS NULL)"),
    )
    level = (
        logging.WARNING
        if metrics["unreadable"] or metrics["without_id"]
        else logging.INFO
    )
    message = "%(kind)s: of %(rows)d raw rows, %(unreadable)d unreadable and %(without_id)d without id are left out"
    log.log(level, message, {"kind": kind, **metrics})
    return parsed_df, _Extent(
        metrics["rows"] + (watermark.rows if watermark else 0), metrics["highest"] or 0
    )


def _assign_surrogate_keys(
    updates_df: DataFrame, table: KeyedTable, order_by: ColumnNames
) -> DataFrame:
    """Add ``id`` to deduplicated rows, reusing existing surrogate keys and assigning new ones in the given order."""
    if not table.history():
        return assign_surrogate_keys(updates_df, order_by)
    existing_df = table.read()
    joined_df, _ = stage(
        updates_df.join(existing_df.select("source_id", "id"), "source_id", "left")
    )
    last_partition_df = (
        table.read_partitions([max(table.partitions(), key=int)])
        if table.partitions()
        else existing_df
    )
    inserts_df = assign_surrogate_keys(
        joined_df.filter("id IS NULL").drop("id"),
        order_by,
        next_surrogate_key(last_partition_df),
    )
    return joined_df.filter("id IS NOT NULL").unionByName(inserts_df)


def _upsert_by_source_id(stored: DataFrame, offered: DataFrame) -> DataFrame:
    return upsert(
        stored,
        offered,
        "source_id",
        [name for name in stored.columns if name not in ("id", "source_id")],
    )


def _upsert_if_newer(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Keep each game's row from the latest run. Incoming rows already carry the stored ``id``, so it is preserved."""
    return dedupe_first(
        stored.unionByName(offered), "source_id", records.LATEST_RUN_ORDER
    )
