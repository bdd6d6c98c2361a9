"""Game version history as a Type 2 slowly changing dimension (SCD).

A late-arriving run can split a version or merge two, which cannot be derived from the versions alone. The
``game_sightings`` table therefore stores one observation per game and load, and is used to rebuild the
versions of the games in each load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from terrace.operators.columns import union_all
from terrace.plans.catalog import records
from terrace.plans.catalog.records import RATING_FIELDS
from terrace.runtime import run_concurrently, scratch_scope, stage
from terrace.sources.keyed import KeyedTable, MergingTable
from terrace.sources.loading import upsert_batch
from terrace.sources.runs import PendingRuns
from terrace.sources.warehouse import Warehouse

_TRACKED_FIELDS_SCHEMA = "name string, rating double, ratings_count bigint"
_OBSERVATION_SCHEMA = f"source_id bigint, run_at timestamp, {_TRACKED_FIELDS_SCHEMA}, row_id bigint, page_id bigint, page_position int"
_VERSION_SCHEMA = f"source_id bigint, version int, {_TRACKED_FIELDS_SCHEMA}, valid_from timestamp, valid_to timestamp"
# Nulls sort last, so a stored record takes precedence over a landed record with the same timestamp.
_OBSERVATION_ORDER = ["row_id", "page_id", "page_position"]


@scratch_scope()
def update_history(
    raw_games: DataFrame, pages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Incrementally update the version history from raw games and landed runs, and return it.

    The update is idempotent and safe to restart. The result does not depend on input batching or arrival order.
    """
    observations = KeyedTable(
        warehouse, "clean", "game_sightings", _OBSERVATION_SCHEMA, hashed="source_id"
    )
    history = KeyedTable(
        warehouse, "clean", "game_versions", _VERSION_SCHEMA, hashed="source_id"
    )
    raw_runs, page_runs = run_concurrently(
        warehouse.spark,
        lambda: PendingRuns(
            raw_games.withColumn("run_at", col("ingested_at")),
            "id",
            warehouse,
            "game_versions_raw",
        ),
        lambda: PendingRuns(pages, "page_id", warehouse, "game_versions_pages"),
    )
    if raw_runs or page_runs:
        parsed = records.parse_stored_records(
            raw_runs.rows, RATING_FIELDS
        ).withColumnRenamed("ingested_at", "run_at")
        batch = union_all(
            parsed.filter("source_id IS NOT NULL"),
            records.extract_landed_games(page_runs.rows, RATING_FIELDS),
        )
        batch, _ = stage(batch.to(observations.schema))
        MergingTable.of_first_rows(
            observations, ["source_id", "run_at"], _OBSERVATION_ORDER
        ).merge(batch)
        affected = observations.read().join(
            batch.select("source_id").distinct(), "source_id", "left_semi"
        )
        upsert_batch(history, build_version_history(affected), "source_id")
        run_concurrently(warehouse.spark, raw_runs.mark_loaded, page_runs.mark_loaded)
    return history.read()


def build_version_history(observations: DataFrame) -> DataFrame:
    """Create a version for each observation that differs from the game's previous one.

    Each window partition is bounded by the number of loads.
    """
    window = Window.partitionBy("source_id").orderBy("run_at")
    values = struct(*RATING_FIELDS)
    changes = observations.withColumn(
        "repeats", lag(values).over(window).eqNullSafe(values)
    ).filter("NOT repeats")
    return changes.select(
        "source_id",
        row_number().over(window).alias("version"),
        *RATING_FIELDS,
        col("run_at").alias("valid_from"),
        lead("run_at").over(window).alias("valid_to"),
    )
