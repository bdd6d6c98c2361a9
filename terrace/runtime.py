"""Scratch storage, checkpointing and concurrency helpers for multi-pass jobs.

Intermediate results needed by later passes are written to ``spark.checkpoint.dir``, so they
survive executor loss. Files created inside a :func:`scratch_scope` are deleted when the
scope exits.
"""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from math import ceil
from typing import Any, ParamSpec, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from terrace.errors import SettingsError
from terrace.paths import ManagedCheckpoint, TempDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_PER_TASK = 100_000

Metrics = dict[str, Any]
K = TypeVar("K")
V = TypeVar("V")
P = ParamSpec("P")

_folder_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise SettingsError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="terrace-")
        if (
            checkpoint_dir is None
            or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> TempDirectory:
    """Return a unique temporary directory under the shared directory."""
    return TempDirectory(spark, get_shared_dir(spark), label)


def observe_metrics(df: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Collect the row count (``rows``) and given aggregates during the next action on ``df``, with no extra pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return df.observe(observation, expr("count(*) AS rows"), *metric_exprs), observation


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the checkpoints and staged files created in the block or decorated job when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, for steps that stage their results.

    Otherwise, shuffle files accumulate until the JVM runs garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def self_contained(step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap a multi-pass step in its own :func:`scratch_scope`, retaining only its checkpointed result."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            return _checkpoint_in_scope(outer_scope, step(*args, **kwargs))

    return wrapper


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so that multiple steps can reuse it."""
    return _checkpoint_in_scope(_scope.get(), df)


def checkpoint_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, Metrics]:
    """Checkpoint ``df`` with :func:`pin` and return it with the metrics from :func:`observe_metrics`."""
    observed_df, observation = observe_metrics(df, **measures)
    return pin(observed_df), observation.get


def coalesce_by_row_count(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce ``df`` based on its known row count, so that steps on small data avoid shuffles."""
    return df.coalesce(max(1, ceil(rows / ROWS_PER_TASK)))


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint iteration state with :func:`pin`, then apply :func:`coalesce_by_row_count`."""
    checkpointed_df, metrics = checkpoint_with_metrics(df)
    return coalesce_by_row_count(checkpointed_df, metrics["rows"])


@contextmanager
def staged(df: DataFrame, **measures: Column) -> Iterator[tuple[DataFrame, Metrics]]:
    """Like :func:`checkpoint_with_metrics`, but write temporary Parquet files that are deleted on exit.

    Unlike a checkpoint, Parquet files support column pruning and have accurate size statistics.
    A checkpoint inherits its plan's size estimate, which iterative self-joins raise to a higher
    power on every pass until query planning stalls.
    """
    spark = df.sparkSession
    with create_scratch_dir(spark, "stage") as staging_dir:
        observed_df, observation = observe_metrics(df, **measures)
        observed_df.write.parquet(staging_dir.path)
        yield spark.read.schema(df.schema).parquet(staging_dir.path), observation.get


def stage(df: DataFrame, **measures: Column) -> tuple[DataFrame, Metrics]:
    """Keep ``df`` :func:`staged` until the enclosing :func:`scratch_scope` exits, and coalesce it by row count."""
    scope = _scope.get()
    if scope is None:
        raise RuntimeError("files can be staged only inside a scratch scope")
    staged_df, metrics = scope.enter_context(staged(df, **measures))
    return coalesce_by_row_count(staged_df, metrics["rows"]), metrics


def map_concurrently(
    spark: SparkSession, items: Iterable[K], step: Callable[[K], V]
) -> dict[K, V]:
    """Run ``step`` on a few independent items, such as the tables of a layer, as concurrent Spark jobs.

    Waits for all steps to finish before raising the first failure, so none keeps running in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], V]) -> list[V]:
    """Run independent callables with :func:`map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, steps, lambda step: step()).values())


def _checkpoint_in_scope(scope: ExitStack | None, df: DataFrame) -> DataFrame:
    get_shared_dir(df.sparkSession)
    if scope is None:
        return df.checkpoint()
    return scope.enter_context(ManagedCheckpoint(df)).rows
