"""Tables with one row per key, where each load rewrites only the affected partitions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws, lit, pmod
from pyspark.sql.types import StructType

from terrace.functions.names import ColumnNames, as_name_list, quoted, sql_text
from terrace.operators.columns import union_all
from terrace.operators.loads import dedupe_first
from terrace.runtime import scratch_scope, stage
from terrace.sources.versions import PARTITION, Check, Version
from terrace.sources.warehouse import CatalogTable, Warehouse

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable(CatalogTable):
    """A table that stores exactly one row per key regardless of size, so readers never need to deduplicate.

    Rows are hash-partitioned on the ``hashed`` columns, using the warehouse's bucket count at the time of the
    first write, or partitioned by the ``partition`` expression, such as a date. In both cases, a key must
    always map to the same partition. The catalog exposes the partition as the ``part`` column.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: StructType | str,
        *,
        hashed: ColumnNames = (),
        partition: Column | None = None,
    ):
        # Partition locations registered in the catalog; unknown until the table is opened.
        self._registered: dict[str, str] | None = None
        super().__init__(warehouse, layer, name, schema, partitioned=True)
        self._registered = self._registered or {}
        self._is_hashed = partition is None
        if self._is_hashed:
            num_buckets = next(
                (int(bucket.partition("-of-")[2]) for bucket in self.partitions()),
                warehouse.buckets,
            )
            # Use the same hash as Spark's shuffle, so each task writes to only a few buckets after merging by key.
            partition = concat_ws(
                "-of-",
                pmod(F.hash(*as_name_list(hashed)), num_buckets),
                lit(num_buckets),
            )
        self._partition = partition.cast("string")

    @scratch_scope()
    def update(
        self,
        batch: DataFrame,
        merge_fn: MergeFunction,
        load_id: str = "",
        check: Check | None = None,
    ) -> None:
        """Atomically replace the partitions affected by ``batch`` with ``merge_fn(existing_df, batch)``.

        An already committed load or an empty batch is a no-op.
        """
        if load_id in self.loads():
            return
        if self.partitions():
            batch, metrics = stage(batch, touched=collect_set(self._partition))
            existing_df = self.read_partitions(metrics["touched"])
            affected_partitions = metrics["touched"]
        else:
            # The table is empty, or was written unpartitioned and is partitioned by this update.
            existing_df, affected_partitions = self.read(), []
        merged_df = merge_fn(existing_df, batch)
        if not self._is_hashed:
            merged_df = (
                merged_df.withColumn(PARTITION, self._partition)
                .hint("rebalance", PARTITION)
                .drop(PARTITION)
            )
        self.replace_partitions(
            merged_df, self._partition, load_id, also=affected_partitions, check=check
        )

    def _published(self, *_versions: Version) -> None:
        locations = {name: paths[-1] for name, paths in self.partitions().items()}
        changed_partitions = {
            name: (
                f"PARTITION ({PARTITION} = {sql_text(name)})",
                f"LOCATION {sql_text(path)}",
            )
            for name, path in locations.items() - (self._registered or {}).items()
        }
        if changed_partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(' '.join, changed_partitions.values()))}"
            )
            self._register_columns()
        for name, (partition, location) in changed_partitions.items():
            if self._registered is None or name in self._registered:
                self.spark.sql(f"ALTER TABLE {self.name} {partition} SET {location}")
        self._registered = locations


class MergingTable:
    """Merges loads into a :class:`KeyedTable`, with the same result regardless of load order or batching.

    ``reduce_fn`` reduces a DataFrame to one row per key and must be associative and commutative, like a sum
    or selecting the latest row. ``counts_repeats`` indicates whether replayed rows change the table.
    """

    def __init__(
        self,
        table: KeyedTable,
        reduce_fn: Callable[[DataFrame], DataFrame],
        counts_repeats: bool,
    ):
        self.table = table
        self.counts_repeats = counts_repeats
        self._combine = reduce_fn

    @classmethod
    def of_first_rows(
        cls, table: KeyedTable, keys: ColumnNames, order_by: ColumnNames
    ) -> "MergingTable":
        """Create a table that keeps the entire first row per key by ``order_by``. A load's missing columns are null."""
        return cls(
            table,
            partial(dedupe_first, keys=keys, order_by=order_by),
            counts_repeats=False,
        )

    @classmethod
    def of_totals(
        cls, table: KeyedTable, keys: ColumnNames, **agg_fns: Callable[[str], Column]
    ) -> "MergingTable":
        """Create a table that sums each non-key column per key, unless ``agg_fns`` overrides its aggregate function."""
        agg_exprs = [
            agg_fns.get(name, F.sum)(name).alias(name)
            for name in table.schema.names
            if name not in as_name_list(keys)
        ]
        columns = list(map(quoted, table.schema.names))
        return cls(
            table,
            lambda df: df.groupBy(*as_name_list(keys)).agg(*agg_exprs).select(columns),
            counts_repeats=True,
        )

    def merge(self, batch: DataFrame, load_id: str = "") -> None:
        """Merge ``batch`` into the table, unless ``load_id`` has already been committed."""
        reduced_df = self._combine(batch) if self.table.partitions() else batch
        self.table.update(
            reduced_df,
            lambda existing_df, new_df: self._combine(union_all(existing_df, new_df)),
            load_id,
        )

    def read(self) -> DataFrame:
        """Read the table, which has one row per key."""
        return self.table.read()
