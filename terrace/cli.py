"""Command-line interface: one subcommand per entry point, with its keyword arguments exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from terrace.errors import TerraceError
from terrace.plans.care import queries as care
from terrace.plans.catalog import queries as catalog
from terrace.plans.flows import queries as flows
from terrace.plans.listings import queries as listings
from terrace.plans.listings.settings import ListingsSettings
from terrace.plans.overview import queries as overview
from terrace.runtime import checkpoint_with_metrics, scratch_scope
from terrace.session import build_session
from terrace.sources.warehouse import Warehouse
from terrace.streaming import queries as streams

log = logging.getLogger("terrace")


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _limit(text: str) -> int | None:
    return None if text == "off" else int(text)


# argparse options for each entry point keyword argument.
_OPTIONS = {
    "warehouse": {
        "metavar": "FOLDER",
        "help": "root of the stored tables; without it, jobs use a scratch one",
    },
    "table": {"help": "name of the table in the warehouse's report layer"},
    "folder": {
        "metavar": "FOLDER",
        "help": "where to hand the exports over; without it, a scratch folder",
    },
    "publications": {
        "type": int,
        "help": "how often to publish, each time in place of the last",
    },
    "max_columns": {"type": int, "help": "most columns that the data may give rise to"},
    "settings": {
        "type": ListingsSettings.from_toml,
        "metavar": "FILE",
        "help": "TOML file of listings settings",
    },
    "from_snapshot": {
        "metavar": "PATH",
        "help": "take the records from a JSON snapshot or array file",
    },
    "loaded_at": {
        "type": _instant,
        "metavar": "TIME",
        "help": "load time to record, instead of now",
    },
    "now": {
        "type": _instant,
        "metavar": "TIME",
        "help": "the landed run to refresh from, instead of the next one",
    },
    "cutoffs": {
        "type": _instant,
        "nargs": "*",
        "metavar": "TIME",
        "help": "times of receipt at which a load ends",
    },
    "max_records": {
        "type": _limit,
        "metavar": "N|off",
        "help": "records to read per run",
    },
    "max_age_hours": {"type": float, "help": "age above which a feed is stale"},
    "collection_year": {
        "type": int,
        "help": "year on whose 31 March the collection ends",
    },
    "strict": {"action": "store_true", "help": "stop on a bad date or an unknown code"},
    "sql": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "TEXT"),
        "help": "also load this statement's result",
    },
    "threshold": {"type": float, "help": "lowest rating to show"},
    "bins": {"type": int, "help": "number of bins"},
    "top": {"type": int, "help": "length of the top list"},
    "offset": {"type": int, "help": "rows to skip"},
    "limit": {"type": int, "help": "rows on the page"},
    "age_group": {"help": "filter value, or All"},
    "sex": {"help": "filter value, or All"},
    "activity_level": {"help": "filter value, or All"},
    "fraction": {"type": float, "help": "share of the hub's trips to append"},
    "seed": {"type": int, "help": "seed of the sample"},
    "files_per_batch": {"type": int, "help": "most files to take in at once"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep polling at this interval, such as '1 minute'",
    },
}


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports (the public functions of the ``queries`` modules), keyed by name."""
    return {
        name: function
        for module in (catalog, listings, flows, care, overview, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one entry point. Return exit code 1 if the job fails or reports any failed tests."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args = vars(_build_parser().parse_args(argv))
        spark_conf = dict(args.pop("conf"))
        return _run_job(
            spark or build_session(f"terrace {args['job']}", settings=spark_conf),
            **args,
        )
    except TerraceError as error:
        log.error("%s", error)
        return 1


@scratch_scope()
def _run_job(
    spark: SparkSession, job: str, source: str, output: str | None, **options
) -> int:
    namespace = options.pop("namespace", None)
    buckets = options.pop("buckets", None)
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], namespace, buckets
        )
    result_df = entry_points()[job](spark, source, **options)

    failed_count = 0
    if "passed" in result_df.columns:
        result_df, metrics = checkpoint_with_metrics(
            result_df, failed=expr("count_if(NOT passed)")
        )
        failed_count = metrics["failed"]
        log.log(
            logging.ERROR if failed_count else logging.INFO,
            "%(failed)d of %(rows)d tests failed",
            metrics,
        )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
    return 1 if failed_count else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="terrace", description="Run a Terrace job or report on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in entry_points().items():
        summary = inspect.getdoc(function).splitlines()[0]
        job = subparsers.add_parser(name, help=summary, description=summary)
        job.add_argument(
            "source",
            metavar="INPUT",
            help="folder of the landed tables, or a care return's JDBC URL",
        )
        job.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result there as Parquet instead of showing it",
        )
        job.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="K=V",
            help="a Spark setting",
        )
        for option, parameter in inspect.signature(function).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                job.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
            if option == "warehouse":
                job.add_argument(
                    "--namespace",
                    metavar="NAME",
                    help="prefix of the warehouse's SQL namespaces",
                )
                job.add_argument(
                    "--buckets",
                    type=int,
                    help="partitions of new keyed tables; by default one per core",
                )
    return parser
