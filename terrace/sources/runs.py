"""Data ingested in runs, each identified by its timestamp in the ``run_at`` column."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from terrace.operators.skew import SkewAwareLookup
from terrace.sources.warehouse import Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_LOAD_PREFIX = "run-"


@dataclass(frozen=True, order=True)
class Run:
    """A run timestamp, stored as epoch microseconds to be independent of the local time zone."""

    micros: int

    @classmethod
    def of(cls, timestamp: datetime) -> "Run":
        """Create a run from a timestamp, treating naive datetimes as UTC."""
        return cls(
            (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH)
            // timedelta(microseconds=1)
        )

    @classmethod
    def latest(cls, load_ids: Iterable[str]) -> "Run | None":
        """Return the latest run found in a table's load IDs, or None if there is none."""
        timestamps = [
            load_id.split("-")[1]
            for load_id in load_ids
            if load_id.startswith(_LOAD_PREFIX)
        ]
        return cls.of(datetime.fromisoformat(max(timestamps))) if timestamps else None

    @property
    def at(self) -> Column:
        """The run timestamp as a literal column."""
        return timestamp_micros(lit(self.micros))

    @property
    def load(self) -> str:
        """The prefix of this run's load IDs."""
        return f"{_LOAD_PREFIX}{_EPOCH + timedelta(microseconds=self.micros):%Y%m%dT%H%M%S.%fZ}"


def compute_run_states(df: DataFrame, row_key: str) -> DataFrame:
    """Compute a ``state`` fingerprint per ``run_at`` that changes when the run gains rows. Reads only two columns."""
    return df.groupBy("run_at").agg(
        expr(f"concat(count(*), 'x', hex(bit_xor(xxhash64({row_key})))) AS state")
    )


def iter_runs(states_df: DataFrame) -> Iterator[tuple[Run, str]]:
    """Yield each run from :func:`compute_run_states` with its load ID, oldest first. Rows are fetched lazily."""
    for micros, state in (
        states_df.select(unix_micros("run_at"), "state")
        .orderBy("run_at")
        .toLocalIterator()
    ):
        yield Run(micros), f"{Run(micros).load}-{state}"


class PendingRuns:
    """Runs in a landing table that a job still has to load: new runs, late runs and runs that gained rows.

    ``rows`` holds every row of these runs, including previously loaded ones, so the job must resolve each key
    by row order rather than load order. The job calls :meth:`mark_loaded` after its last write.
    """

    def __init__(
        self, landed_df: DataFrame, row_key: str, warehouse: Warehouse, job_name: str
    ):
        self._ledger = warehouse.folder(
            "ledger", job_name, "run_at timestamp, state string"
        )
        states_df = compute_run_states(landed_df, row_key)
        if has_history := bool(self._ledger.history()):
            states_df = states_df.join(
                self._ledger.read(), states_df.columns, "left_anti"
            )
        self._runs = SkewAwareLookup(states_df, "run_at")
        self.rows = landed_df
        if has_history:
            # The lower bound on run_at lets the scan skip files from older runs.
            oldest_run = Run(
                self._runs.table.agg(unix_micros(F.min("run_at"))).first()[0] or 0
            )
            self.rows = self._runs.join(
                landed_df.filter(col("run_at") >= oldest_run.at),
                "left_semi",
                spread_by=row_key,
            )

    def __len__(self) -> int:
        return self._runs.rows

    def mark_loaded(self) -> None:
        """Record the runs as loaded, using the states captured when they were detected as pending."""
        self._ledger.append(self._runs.table)
