"""Tables organized into layers under one root folder and registered in the Spark catalog for SQL access.

The files are the source of truth. Opening a table syncs the catalog with them, so a session recovers
correctly from an empty catalog or from a failure between publishing and registering.
"""

import re
import threading
import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.errors import SettingsError
from terrace.functions.names import ColumnNames, quoted, sql_text
from terrace.operators.quality import require_key
from terrace.paths import StoragePath
from terrace.runtime import create_scratch_dir
from terrace.sources.versions import PARTITION, Version, VersionedFolder


class Warehouse:
    """A root folder with a subfolder and a ``<name>_<layer>`` namespace for each layer.

    If ``name`` is omitted, it is derived from the root to avoid namespace collisions between warehouses.
    New hash-partitioned tables get ``buckets`` partitions, by default one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise SettingsError("a table needs at least one bucket")
        if not root.strip():
            raise SettingsError("a warehouse needs a root folder")
        if name is not None and not re.fullmatch(r"\w+", name, re.ASCII):
            raise SettingsError(
                f"a warehouse name has only letters, digits and underscores, unlike {name!r}"
            )
        self.spark = spark
        self.root = StoragePath(spark, root).uri()
        folder_name = re.sub(r"\W", "_", self.root.rpartition("/")[2], flags=re.ASCII)
        self.name = name or f"{folder_name}_{zlib.crc32(self.root.encode()):08x}"
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        self._namespaces: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, for a run that needs no prior state."""
        return cls(spark, create_scratch_dir(spark, "scratch").path)

    def path(self, layer: str, name: str) -> str:
        """Return the path of a dataset's folder."""
        return f"{self.root}/{layer}/{name}"

    def folder(
        self, layer: str, name: str, schema: StructType | str | None = None
    ) -> VersionedFolder:
        """Open a Parquet dataset without registering it in the catalog."""
        return VersionedFolder(self.spark, self.path(layer, name), schema)

    def holds(self, layer: str, name: str) -> bool:
        """Return whether the dataset has any published versions."""
        return bool(self.folder(layer, name).history())

    def namespace(self, layer: str) -> str:
        """Return a layer's namespace, creating it if it does not exist."""
        namespace = f"{self.name}_{layer}"
        with self._lock:
            if namespace not in self._namespaces:
                location = sql_text(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {location}"
                )
                self._namespaces.add(namespace)
        return namespace


class CatalogTable(VersionedFolder):
    """A dataset registered in the catalog. Its entry points to an empty folder until data is published."""

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: StructType | str,
        partitioned: bool = False,
    ):
        super().__init__(warehouse.spark, warehouse.path(layer, name), schema)
        self.name = f"{quoted(warehouse.namespace(layer))}.{quoted(name)}"
        versions = self.current()
        self.schema = self.schema.toNullable()
        if (
            versions
            and versions[-1].kind != "part"
            and (versions[-1].kind == "full" or self.partitions())
        ):
            # Earlier loads may have added columns that are missing from the caller's schema.
            stored_schema = VersionedFolder(self.spark, self.path).read().schema
            self.schema = StructType(
                [
                    *self.schema,
                    *(f for f in stored_schema if f.name not in self.schema.names),
                ]
            )

        StoragePath(self.spark, empty_path := f"{self.path}/empty").make_folder()
        partition_clause = f"PARTITIONED BY ({PARTITION} string)" if partitioned else ""
        definition = f"({self.schema.toDDL()}) USING parquet {partition_clause} LOCATION {sql_text(empty_path)}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")
        if versions:
            self._published(*versions)

    def _register_columns(self) -> None:
        catalog_columns = self.spark.table(self.name).columns
        if new_fields := [
            field for field in self.schema if field.name not in catalog_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )


class SnapshotTable(CatalogTable):
    """A table that is always fully overwritten. Its catalog entry points to the current version."""

    def append(self, *_args, **_kwargs):
        """Raise TypeError, because the catalog entry can point to only one folder."""
        raise TypeError(
            f"{self.name} is replaced as a whole; use an AppendTable to add rows"
        )

    def _published(self, version: Version) -> None:
        self._register_columns()
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {sql_text(version.path)}")


class AppendTable(CatalogTable):
    """An append-only table. Each write is registered in the catalog as a partition on the ``part`` column."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, schema: StructType | str
    ):
        super().__init__(warehouse, layer, name, schema, partitioned=True)

    def replace(self, *_args, **_kwargs):
        """Raise TypeError, because stored rows are immutable."""
        raise TypeError(f"{self.name} only grows; use a SnapshotTable to replace rows")

    def _published(self, *versions: Version) -> None:
        partition_specs = " ".join(
            f"PARTITION (part = {sql_text(version.path.rpartition('/')[2])}) LOCATION {sql_text(version.path)}"
            for version in versions
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}")


def get_or_create_table(
    warehouse: Warehouse, layer: str, name: str, schema: StructType | str
) -> SnapshotTable:
    """Open a table, creating it and its namespace if they do not exist. This is idempotent."""
    return SnapshotTable(warehouse, layer, name, schema)


def materialize(
    df: DataFrame,
    warehouse: Warehouse,
    layer: str,
    name: str,
    key: ColumnNames = (),
    load_id: str = "",
) -> DataFrame:
    """Overwrite a table with ``df`` and read it back. An empty ``df`` truncates the table.

    If ``key`` has duplicate or null values, this raises and leaves the existing data unchanged.
    """
    table = get_or_create_table(warehouse, layer, name, df.schema)
    table.replace(df, load_id, check=partial(require_key, keys=key) if key else None)
    return table.read()
