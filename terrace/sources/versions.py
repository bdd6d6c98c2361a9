"""Atomic writes to a folder of plain files, using the write-audit-publish pattern.

An in-place overwrite deletes the old data before the new data is complete, and cannot read the data it
replaces. Instead, each write goes to a new subfolder and becomes visible once an empty marker file commits it::

    games/_published/00000001.full.5f1c09ab77d2.seed        marker: version number, kind, attempt and load ID
    games/00000001-5f1c09ab77d2/part-00000.parquet

The current data is the last full version plus any later appends. A write can also be partitioned into
``part=<name>`` subfolders and overwrite only those partitions. Publishing needs no renames, so it is safe on
object stores. Only one job may write to a folder at a time.

A writer that overwrites a dataset repeatedly deletes its own older versions, but retains the previous
version for in-flight readers. Versions written by earlier runs are never deleted.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from terrace.errors import MissingSourceError
from terrace.paths import TempDirectory, StoragePath
from terrace.runtime import Metrics, coalesce_by_row_count, observe_metrics

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]
Kind = Literal["full", "part", "partitions"]

PARTITION = "part"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    suffix: str | None = None

    def save(self, writer: DataFrameWriter, folder: TempDirectory) -> None:
        """Write files to the folder, replacing Spark's file extension with ``suffix`` if set."""
        writer.save(folder.path, self.name, **self.write_options)
        for name in folder.names() if self.suffix else ():
            if name.startswith("part-"):
                folder.move(
                    name, f"{folder.path}/{name.rpartition('.')[0]}{self.suffix}"
                )


PARQUET = FileFormat("parquet")


class Version(NamedTuple):
    """A published write. ``load`` is the caller-supplied load ID, or an empty string."""

    path: str
    kind: Kind
    load: str


class VersionedFolder:
    """A versioned dataset whose writes are published atomically.

    Writes with a load ID are idempotent: a load that is already published is skipped, so it is safe to
    rerun a job or replay a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self._marker_folder = StoragePath(spark, f"{self.path}/_published")
        self._markers: list[str] = []
        self._own_folders: dict[str, TempDirectory] = {}
        self._partition_names: dict[str, list[str]] = {}

    def history(self) -> list[Version]:
        """Return all published versions, oldest first."""
        # Markers are append-only, so the cached list is valid as long as the count is unchanged.
        if self._marker_folder.count() != len(self._markers):
            self._markers = self._marker_folder.names()
        markers = (name.split(".", 3) for name in self._markers)
        return [
            Version(
                f"{self.path}/{version_number}-{attempt}",
                kind,
                unquote("".join(load_id_parts)),
            )
            for version_number, kind, attempt, *load_id_parts in markers
            if version_number.isdigit()
        ]

    def current(self) -> list[Version]:
        """Return the versions that make up the current data."""
        versions = _versions_since_last_full(self.history())
        if not versions or versions[-1].kind != "partitions":
            return versions
        active_paths = {
            folder.rpartition("/")[0]
            for folders in self.partitions().values()
            for folder in folders
        }
        return [
            version
            for version in versions
            if version.path in active_paths or version == versions[-1]
        ]

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition name to its current folders. The result is empty for an unpartitioned dataset."""
        partition_folders: dict[str, list[str]] = {}
        for path, kind, _ in _versions_since_last_full(self.history()):
            if path not in self._partition_names:
                entries = (
                    entry.partition("=")
                    for entry in StoragePath(self.spark, path).names()
                )
                self._partition_names[path] = [
                    name for column, _, name in entries if column == PARTITION
                ]
            for name in self._partition_names[path]:
                if kind != "part":
                    partition_folders.pop(name, None)
                partition_folders.setdefault(name, []).append(
                    f"{path}/{PARTITION}={name}"
                )
        return partition_folders

    def superseded(self) -> list[Version]:
        """Return superseded versions, whose folders a retention job can delete once their readers finish."""
        history = self.history()
        current = set(self.current())
        return [version for version in history if version not in current]

    def loads(self) -> set[str]:
        """Return the IDs of all published loads, including superseded ones."""
        return {version.load for version in self.history() if version.load}

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the current data or a single load. If there is none, return an empty DataFrame with the schema."""
        versions = (
            [version for version in self.history() if version.load == load_id]
            if load_id
            else self.current()
        )
        if not load_id and versions and versions[-1].kind == "partitions":
            return self.read_partitions(self.partitions())
        return self._scan([version.path for version in versions], self.schema)

    def read_partitions(self, names: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing or opening files in any others."""
        partition_folders = self.partitions()
        return self._scan(
            sorted(
                folder for name in names for folder in partition_folders.get(name, ())
            ),
            self.schema,
        )

    def replace(
        self,
        df: DataFrame,
        load_id: str = "",
        *,
        check: Check | None = None,
        skip_empty: bool = False,
        measures: Mapping[str, Column] | None = None,
    ) -> Metrics | None:
        """Overwrite the dataset with ``df``, which may itself read from this dataset.

        ``check`` validates the written files and can raise to prevent publishing. Returns metrics with the
        number of ``rows`` written and the ``measures`` computed over them, or None if the load is already published.
        """
        return self._write(
            df, "full", load_id, check=check, skip_empty=skip_empty, measures=measures
        )

    def append(
        self, df: DataFrame, load_id: str = "", *, partition: Column | None = None
    ) -> Metrics | None:
        """Append rows without modifying existing ones. The return value is the same as for :meth:`replace`.

        ``partition`` computes each row's partition name, which must consist of letters, digits and hyphens.
        """
        if any(version.kind == "partitions" for version in self.history()[-1:]):
            raise TypeError(
                f"{self.path} is replaced partition by partition, so nothing can be appended to it"
            )
        return self._write(
            df, "part", load_id, skip_empty=not load_id, partition=partition
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition: Column,
        load_id: str = "",
        *,
        also: Iterable[str] = (),
        check: Check | None = None,
    ) -> Metrics | None:
        """Overwrite the partitions present in ``df``, plus those listed in ``also`` even if they get no rows."""
        return self._write(
            df,
            "partitions",
            load_id,
            check=check,
            skip_empty=not (load_id or also),
            partition=partition,
            also=also,
        )

    def _write(
        self,
        df: DataFrame,
        kind: Kind,
        load_id: str,
        *,
        skip_empty: bool,
        check: Check | None = None,
        measures: Mapping[str, Column] | None = None,
        partition: Column | None = None,
        also: Iterable[str] = (),
    ) -> Metrics | None:
        history = self.history()
        if load_id and any(version.load == load_id for version in history):
            log.info("%s already holds load %s", self.path, load_id)
            return None
        version_number = f"{len(history) + 1:08d}"
        folder = TempDirectory(self.spark, self.path, version_number)
        active_paths = {version.path for version in self.current()}
        observed_df, observation = observe_metrics(df, **(measures or {}))
        writer = observed_df.write
        if partition is not None:
            writer = observed_df.withColumn(PARTITION, partition).write.partitionBy(
                PARTITION
            )
        self.file_format.save(writer, folder)
        for name in also:
            StoragePath(self.spark, f"{folder.path}/{PARTITION}={name}").make_folder()
        metrics = observation.get
        if skip_empty and not metrics["rows"]:
            folder.remove()
            log.info("no rows for %s; it stays as it is", self.path)
            return metrics
        if check:
            check(
                coalesce_by_row_count(
                    self._scan([folder.path], df.schema), metrics["rows"]
                )
            )

        marker = ".".join(
            filter(None, (version_number, kind, folder.token, quote(load_id, safe="")))
        )
        StoragePath(self.spark, f"{self.path}/_published/{marker}").touch()
        self._markers.append(marker)
        self.schema = df.schema.toNullable()
        self._published(Version(folder.path, kind, load_id))
        log.info("published %d rows as %s", metrics["rows"], folder.path)

        for path in self._own_folders.keys() - active_paths:
            self._own_folders.pop(path).remove()
        self._own_folders[folder.path] = folder
        return metrics

    def _scan(self, folders: list[str], schema: StructType | None) -> DataFrame:
        """Read folders given in write order. If ``schema`` is None, infer it from the last folder."""
        reader = self.spark.read.format(self.file_format.name).options(
            recursiveFileLookup=True, **self.file_format.read_options
        )
        if folders:
            return reader.load(
                folders,
                schema=reader.load(folders[-1]).schema if schema is None else schema,
            )
        if schema is None:
            raise MissingSourceError(f"nothing is published in {self.path}")
        return (
            self.spark.range(0)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _published(self, version: Version) -> None:
        """Hook called after each publish so subclasses can register the version elsewhere, such as in a catalog."""


def _versions_since_last_full(history: list[Version]) -> list[Version]:
    return history[
        max(
            (i for i, version in enumerate(history) if version.kind == "full"),
            default=0,
        ) :
    ]
