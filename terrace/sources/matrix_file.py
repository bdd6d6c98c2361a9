"""Read and write a square matrix as one CSV file. Each line is a single string, so no column limit applies.

Lines are built and read in parallel. Only the final step runs as a single task, to produce a single file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from terrace.runtime import self_contained, stage
from terrace.sources.versions import FileFormat

TEXT_LINES = FileFormat("text", {"lineSep": "\n"}, {"lineSep": "\n"}, suffix=".csv")

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def format_matrix_lines(cells: DataFrame) -> DataFrame:
    """Format a dense matrix of (row label, column label, value) cells as CSV lines: a header, then sorted rows."""
    row, col, value = cells.columns
    header = cells.filter(F.col(row) == F.col(col)).agg(
        sort_array(collect_list(col)).alias("labels")
    )
    header = header.select(
        lit(None),
        concat_ws(",", transform(array_prepend("labels", row), _quote_csv_field)),
    )
    values = sort_array(collect_list(struct(col, value)))[value].cast("array<string>")
    body = cells.groupBy(row).agg(
        concat_ws(",", _quote_csv_field(F.col(row)), values).alias("value")
    )
    return body.union(header).repartition(1).sortWithinPartitions(row).select("value")


@self_contained
def read_matrix_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse the CSV file in a directory into one row per record, with ``fields`` and ``is_header`` columns."""
    lines = spark.read.text(path, **TEXT_LINES.read_options).selectExpr(
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line) AS place",
        "value",
    )
    lines, metrics = stage(
        lines,
        first=F.min("place"),
        # A line has unbalanced quotes only when a label contains a line break.
        unbalanced=expr("""count_if(regexp_count(value, '"') % 2 = 1)"""),
    )
    if metrics["unbalanced"]:
        lines = _merge_multiline_records(lines)
    fields = transform(
        regexp_extract_all(concat("value", lit(",")), lit(_CSV_FIELD_PATTERN)),
        _unquote_csv_field,
    )
    is_header = (F.col("place.split") == metrics["first"].split) & (
        F.col("place.line") == metrics["first"].line
    )
    return lines.select(fields.alias("fields"), is_header.alias("is_header"))


def read_matrix(
    spark: SparkSession, path: str, row: str, col: str, value: str
) -> DataFrame:
    """Read an integer matrix file in long format, with one row per cell."""
    records = read_matrix_records(spark, path)
    with_header = records.filter("NOT is_header").withColumn(
        "header", records.filter("is_header").select("fields").scalar()
    )
    cells = with_header.selectExpr(
        "fields[0] AS label",
        "inline(slice(arrays_zip(header, fields), 2, size(fields)))",
    )
    return cells.toDF(row, col, value).withColumn(value, F.col(value).cast("bigint"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records whose quoted fields span multiple lines."""
    quote_boundaries = (
        lines.filter("""regexp_count(value, '"') % 2 = 1""")
        .agg(sort_array(collect_list("place")))
        .scalar()
    )
    with_boundaries = lines.withColumn("turns", quote_boundaries).selectExpr(
        "*", "filter(turns, turn -> turn < place) AS earlier"
    )
    grouped_lines = with_boundaries.groupBy(
        expr("if(size(earlier) % 2 = 1, element_at(earlier, -1), place) AS start")
    )
    record_text = expr(
        r"array_join(sort_array(collect_list(struct(place, value))).value, '\n')"
    )
    return grouped_lines.agg(record_text).toDF("place", "value")


def _quote_csv_field(label: Column) -> Column:
    escaped = concat(lit('"'), replace(label, lit('"'), lit('""')), lit('"'))
    return when(label.rlike(r'\A\z|[",\r\n]'), escaped).otherwise(label)


def _unquote_csv_field(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
