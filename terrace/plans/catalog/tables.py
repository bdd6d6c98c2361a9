"""Access to the upstream tables of catalog jobs and reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terrace.plans.catalog import records
from terrace.plans.catalog.raw_layer import RAW_SCHEMA
from terrace.plans.catalog.typed_layer import BRIDGE_TABLE, TYPED_SCHEMAS
from terrace.runtime import pin
from terrace.sources.inputs import has_input, read_input
from terrace.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CatalogTables:
    """Reads catalog tables from the warehouse if they exist there, and otherwise derives them from the landed tables.

    This lets the layers run as separate steps. A report on a populated warehouse parses no JSON, and a
    report without a warehouse parses only the fields it needs.
    """

    spark: SparkSession
    data_dir: str
    warehouse: Warehouse | None = None

    def pages(self) -> DataFrame:
        """Read the landed response pages."""
        return read_input(self.spark, self.data_dir, "catalog_pages", spread=True)

    def landed_raw(self) -> dict[str, DataFrame]:
        """Read a previous store's raw tables, keyed by record kind. Empty if the catalog starts from pages only."""
        kinds = [
            kind
            for kind in records.KINDS
            if has_input(self.spark, self.data_dir, f"raw_{kind}")
        ]
        return {
            kind: read_input(self.spark, self.data_dir, f"raw_{kind}") for kind in kinds
        }

    def raw(self, kind: str) -> DataFrame:
        """Read the raw table for a record kind."""
        if self._holds("raw", kind):
            return self.warehouse.folder("raw", kind, RAW_SCHEMA).read()
        return read_input(self.spark, self.data_dir, f"raw_{kind}", spread=True)

    def typed(self, kind: str, fields: Sequence[str]) -> DataFrame:
        """Return one typed row per id, with ``source_id`` and the given fields."""
        if self._holds("clean", kind):
            return self._stored_typed(kind).select("source_id", *fields)
        return records.build_typed_records(
            records.parse_stored_records(self.raw(kind), fields), fields
        )

    def bridge(self) -> DataFrame:
        """Return the bridge table of ``game_id`` and ``platform_id`` pairs."""
        if self._holds("clean", BRIDGE_TABLE):
            return self._stored_typed(BRIDGE_TABLE)
        return records.game_platforms(
            records.parse_stored_records(self.raw("games"), ["platforms"])
        )

    def games_and_bridge(self, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the typed games and the bridge table, parsing the raw games only once if neither is stored."""
        if self._holds("clean", "games") or self._holds("clean", BRIDGE_TABLE):
            return self.typed("games", fields), self.bridge()
        parsed_df = pin(
            records.parse_stored_records(self.raw("games"), (*fields, "platforms"))
        )
        return records.build_typed_records(parsed_df, fields), records.game_platforms(
            parsed_df
        )

    def _holds(self, layer: str, name: str) -> bool:
        return self.warehouse is not None and self.warehouse.holds(layer, name)

    def _stored_typed(self, name: str) -> DataFrame:
        return self.warehouse.folder("clean", name, TYPED_SCHEMAS[name]).read()
