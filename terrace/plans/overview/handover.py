"""Publish the flow and catalog exports to fixed paths for downstream tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from terrace.operators.columns import union_labelled
from terrace.plans.catalog.records import KINDS
from terrace.plans.catalog.typed_layer import build_export_rows
from terrace.plans.flows.matrix import od_matrix
from terrace.runtime import map_concurrently, pin, scratch_scope, self_contained
from terrace.sources.files import CSV, HandoverFolder
from terrace.sources.matrix_file import (
    TEXT_LINES,
    format_matrix_lines,
    read_matrix_records,
)
from terrace.sources.versions import PARQUET

_FORMATS = {"trips": CSV, "od_matrix": TEXT_LINES, **dict.fromkeys(KINDS, PARQUET)}


class ExportPublisher:
    """Writes one subdirectory per dataset: CSV for ``trips`` and ``od_matrix``, Parquet for the catalog datasets.

    The subdirectories must not contain data from before this run; see :class:`HandoverFolder`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folders = {
            name: HandoverFolder(spark, f"{folder.rstrip('/')}/{name}", fmt)
            for name, fmt in _FORMATS.items()
        }

    @scratch_scope()
    def publish(
        self,
        trips: DataFrame,
        zones: DataFrame,
        raw_tables: Mapping[str, DataFrame],
        times: int = 1,
    ) -> None:
        """Write all five datasets in full ``times`` times, overwriting this publisher's previous output.

        The matrix and catalog datasets are computed once and reused across writes. Trips need no transformation,
        so they are reread from the source for each write.
        """
        derived = {"od_matrix": format_matrix_lines(od_matrix(trips, zones))}
        derived |= {kind: build_export_rows(raw_tables[kind], kind) for kind in KINDS}
        if times > 1:
            derived = map_concurrently(
                self._spark, derived, lambda name: pin(derived[name])
            )
        datasets = {"trips": trips, **derived}
        for _ in range(times):
            map_concurrently(
                self._spark,
                datasets,
                lambda name: self._folders[name].publish(datasets[name]),
            )

    @self_contained
    def manifest(self) -> DataFrame:
        """List each published ``dataset`` with its ``format``, relative ``path``, ``column_names`` and ``row_count``."""
        return union_labelled(
            map_concurrently(self._spark, self._folders, self._describe), "dataset"
        )

    def _describe(self, name: str) -> DataFrame:
        path = self._folders[name].path
        file_format = _FORMATS[name]
        if file_format is TEXT_LINES:
            df = read_matrix_records(self._spark, path)
            format_name = "csv"
            columns = expr("max(if(is_header, fields, NULL))")
            row_count = expr("count_if(NOT is_header)")
        else:
            df = self._spark.read.load(
                path, file_format.name, **file_format.read_options
            )
            format_name = file_format.name
            columns = lit(df.columns)
            row_count = count("*")
        return df.select(lit(format_name), lit(name), columns, row_count).toDF(
            "format", "path", "column_names", "row_count"
        )
