"""Deterministic, exact-size sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from terrace.functions.names import ColumnNames, as_name_list
from terrace.operators.ranking import global_row_number
from terrace.operators.skew import repeat_rows
from terrace.runtime import checkpoint_with_metrics


def sample_exact(
    df: DataFrame, fraction: float, key: ColumnNames, seed: int = 1
) -> DataFrame:
    """Sample ``fraction`` of the rows, rounded to the nearest row, uniformly and without replacement.

    Rows with the same ``key`` must be exact duplicates. Each duplicate gets its own hash of the seed,
    key and copy number, so the sample does not depend on row order or partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
    keys = as_name_list(key)
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    distinct_df, metrics = checkpoint_with_metrics(counts_df, total=F.sum("_copies"))
    hashed_df = repeat_rows(distinct_df, "_copies", "_copy").withColumn(
        "_lot", xxhash64(lit(seed), *keys, "_copy")
    )
    numbered_df = global_row_number(hashed_df, ["_lot", *keys, "_copy"], "_draw")
    return numbered_df.filter(
        col("_draw") <= round(fraction * (metrics["total"] or 0))
    ).select(*df.columns)


def oversample_stratum(
    df: DataFrame,
    predicate: Column,
    fraction: float,
    key: ColumnNames,
    seed: int = 1,
    flag_col: str = "added",
) -> DataFrame:
    """Append a :func:`sample_exact` sample of the rows matching ``predicate``, marking them with ``flag_col``."""
    sample_df = sample_exact(df.filter(predicate), fraction, key, seed)
    return df.withColumn(flag_col, lit(False)).unionByName(
        sample_df.withColumn(flag_col, lit(True))
    )
