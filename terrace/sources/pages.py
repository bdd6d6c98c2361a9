"""Extract records from paginated responses. Each page's ``body`` is a JSON object with an array of records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, size
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from terrace.functions.documents import array_elements_as_json
from terrace.functions.names import ColumnNames, as_name_list, parse_sort_keys
from terrace.operators.ranking import global_row_number, top_k_per_group
from terrace.operators.records import parse_json_records
from terrace.runtime import ROWS_PER_TASK, pin


def parse_pages(pages: DataFrame, records_field: str) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag and ``records``, an array of JSON strings (null if absent)."""
    parsed_pages = _parse_page_bodies(pages, records_field, StringType())
    return parsed_pages.withColumn(
        "records", array_elements_as_json("body", records_field, "records")
    ).drop("body")


def explode_records(parsed_pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed pages into one row per record, with its 1-based ``page_position`` and ``raw_json``.

    With ``keep_empty``, a page without records produces one row with a null position.
    """
    exploded_df = _explode_with_position(parsed_pages, keep_empty)
    return exploded_df.selectExpr(
        "* EXCEPT (record)", "coalesce(record, 'null') AS raw_json"
    )


def extract_page_records(pages: DataFrame, records_field: str) -> DataFrame:
    """Extract the records from all parseable pages, including duplicates."""
    return explode_records(parse_pages(pages, records_field).drop("readable"))


def extract_typed_page_records(
    pages: DataFrame, records_field: str, schema: str, keep_empty: bool = False
) -> DataFrame:
    """Parse each page once into one row per record, with ``readable``, ``page_position`` and the ``schema`` fields.

    Use this when the raw JSON is not needed. See :func:`explode_records` for ``keep_empty``.
    """
    parsed_pages = _parse_page_bodies(
        pages, records_field, StructType.fromDDL(schema)
    ).drop("body")
    return _explode_with_position(parsed_pages, keep_empty).selectExpr(
        "* EXCEPT (record)", "record.*"
    )


def take_first_records(
    pages: DataFrame,
    records_field: str,
    order_by: ColumnNames,
    max_records: int | None,
    per: ColumnNames = (),
) -> DataFrame:
    """Return the first ``max_records`` records (all if None) of each ``per`` group, numbered in page order as ``seq``."""
    if max_records is not None and max_records < 0:
        raise ValueError("max_records cannot be negative")
    non_empty_pages = (
        parse_pages(pages, records_field).filter("size(records) > 0").drop("readable")
    )
    if max_records is None or max_records > ROWS_PER_TASK:
        order_cols = [*as_name_list(order_by), "page_position"]
        numbered_df = global_row_number(
            explode_records(pin(non_empty_pages)), order_cols, "seq", partition_by=per
        )
    else:
        # The first N records span at most N non-empty pages, which bounds the window size.
        first_pages = top_k_per_group(
            non_empty_pages, per, order_by, max_records, "_page"
        )
        page_window = Window.partitionBy(*as_name_list(per)).orderBy(
            *parse_sort_keys(order_by)
        )
        preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
        first_pages = first_pages.withColumn(
            "seq", coalesce(F.sum(size("records")).over(preceding_window), lit(0))
        ).drop("_page")
        numbered_df = explode_records(
            first_pages.filter(f"seq < {max_records}")
        ).withColumn("seq", expr("seq + page_position"))
    return (
        numbered_df
        if max_records is None
        else numbered_df.filter(f"seq <= {max_records}")
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a directory as a page: ``page_no`` (the last number in its name), ``file_name`` and ``body``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "try_cast(regexp_extract(_metadata.file_name, '([0-9]+)[^0-9]*$') AS bigint) AS page_no",
        "_metadata.file_name AS file_name",
        "value AS body",
    )


def read_paged_json(
    spark: SparkSession, path: str, records_field: str, max_records: int | None = None
) -> DataFrame:
    """Read a directory of page files and apply :func:`take_first_records`."""
    return take_first_records(
        read_page_files(spark, path),
        records_field,
        ["page_no", "file_name"],
        max_records,
    )


def _parse_page_bodies(
    pages: DataFrame, records_field: str, record_type: DataType
) -> DataFrame:
    page_schema = StructType().add(records_field, ArrayType(record_type))
    return parse_json_records(
        pages, "body", page_schema, {records_field: "records"}, readable="readable"
    )


def _explode_with_position(parsed_pages: DataFrame, keep_empty: bool) -> DataFrame:
    # Use an outer explode: for an inner one, Spark adds a filter on the array that would convert each record three times.
    exploded_df = parsed_pages.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (page_position, record)"
    )
    exploded_df = exploded_df.withColumn("page_position", expr("page_position + 1"))
    return (
        exploded_df if keep_empty else exploded_df.filter("page_position IS NOT NULL")
    )
