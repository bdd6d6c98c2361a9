"""Read input tables, each stored as a Parquet file or directory named ``<name>.parquet`` in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from terrace.errors import MissingSourceError
from terrace.paths import StoragePath

LISTING_RECORD_SCHEMA = """
    type string, id string,
    attributes struct<
        name: string, ageGroup: string, ageString: string, sex: string, breedPrimary: string, breedString: string,
        coatLength: string, sizeGroup: string, indoorOutdoor: string, activityLevel: string,
        newPeopleReaction: string, pictureThumbnailUrl: string, pictureCount: bigint, isAdoptionPending: boolean,
        isSpecialNeeds: boolean, isCatsOk: boolean, isDogsOk: boolean, isKidsOk: boolean, isHouseTrained: boolean,
        updatedDate: string, descriptionText: string, qualities: array<string>>,
    relationships struct<
        site: struct<town: string, postalCode: string>,
        carers: struct<data: array<struct<type: string, id: string>>>>
"""
_RAW_ROW_SCHEMA = "id bigint, source_id bigint, raw_json string, ingested_at timestamp"
_CARE_ROW_SCHEMA = "row_index bigint, child string, authority string"

SCHEMAS = {
    "catalog_pages": "page_id bigint, run_at timestamp, endpoint string, body string",
    "raw_games": _RAW_ROW_SCHEMA,
    "raw_genres": _RAW_ROW_SCHEMA,
    "raw_platforms": _RAW_ROW_SCHEMA,
    "listing_pages": "page_id bigint, run_at timestamp, shelter_id bigint, page_no int, http_status int, body string",
    "listing_records": f"record_no bigint, run_at timestamp, shelter_id bigint, {LISTING_RECORD_SCHEMA}",
    "listing_fallback": "record_no bigint, raw_json string",
    "trips": """
        scan_id bigint, ticket_id bigint, card_id bigint, origin string, destination string,
        started_at timestamp, ended_at timestamp, received_at timestamp, channel string, remark string
    """,
    "zones": "zone_code string, zone_name string, district string, x_km double, y_km double",
    "care_header": f"{_CARE_ROW_SCHEMA}, sex string, dob string, ethnic string, mother string, mc_dob string",
    "care_episodes": f"{_CARE_ROW_SCHEMA}, decom string, date_ceased string, place string, legal_status string",
    "care_missing": f"{_CARE_ROW_SCHEMA}, absence string, mis_start string, mis_end string",
}

# Minimum on-disk bytes that justify an expensive task, and the bytes per core above which each core already gets a split.
_MIN_TASK_BYTES = 2**17
_MAX_TASK_BYTES = 2**25


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists."""
    return StoragePath(spark, _path(data_dir, name)).exists()


def list_inputs(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """List the input table names that start with ``prefix``."""
    entries = StoragePath(spark, data_dir).names()
    return [
        name.removesuffix(".parquet")
        for name in entries
        if name.startswith(prefix) and name.endswith(".parquet")
    ]


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    declared: bool = True,
    spread: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if ``declared`` is false.

    Set ``spread`` before expensive per-row work such as parsing, to repartition an input that has too few
    splits to use all cores. Large inputs are never repartitioned.
    """
    input_path = _resolve_input_path(spark, data_dir, name)
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    df = reader.parquet(_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    if spread and len(df.inputFiles()) < parallelism:
        size_bytes = input_path.size()
        if 2 * _MIN_TASK_BYTES <= size_bytes < parallelism * _MAX_TASK_BYTES:
            return df.repartition(min(parallelism, size_bytes // _MIN_TASK_BYTES))
    return df


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files, oldest first, using the declared schema."""
    # By default, Spark ignores files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        _path(
            data_dir,
            (
                f"{{{name}}}"
                if _resolve_input_path(spark, data_dir, name).is_file()
                else name
            ),
        )
    )


def _resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> StoragePath:
    path = StoragePath(spark, _path(data_dir, name))
    if not path.exists():
        raise MissingSourceError(f"the table {name} has not landed in {data_dir}")
    return path


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
