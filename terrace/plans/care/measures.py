"""Aggregate measures over the cleaned care tables. Rows are reduced per child before any join or window."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    when,
    year,
)

from terrace.functions.values import percentage
from terrace.operators.cleaning import calendar_days_between, with_year
from terrace.operators.columns import union_all
from terrace.operators.filters import drop_self_loops
from terrace.operators.intervals import join_covering_period
from terrace.operators.joins import count_children, densify, pair_grid
from terrace.operators.loads import dedupe_first
from terrace.operators.matrices import flow_counts
from terrace.operators.ranking import global_rank
from terrace.runtime import pin


def case_measures(
    header: DataFrame, episodes: DataFrame, missing: DataFrame
) -> DataFrame:
    """Return the six standard measures as ``measure``, ``period``, ``value``, ``count`` and ``percentage``.

    Each header, episode and child is exploded into one row per measure, so a single aggregation counts them all.
    """
    child_records = episodes.selectExpr("child", "true AS is_episode").union(
        missing.selectExpr("child", "false")
    )
    children = child_records.groupBy("child").agg(
        expr("count_if(is_episode) AS stays"),
        expr("if(bool_and(is_episode), 'No', 'Yes') AS been_missing"),
    )
    measure_rows = union_all(
        _explode_measures(
            header,
            ethnicity=("'all'", "ethnicity"),
            age_buckets=("'all'", "age_buckets"),
        ),
        _explode_measures(
            with_year(episodes, "decom_dt"),
            starts_per_year=("'all'", "decom_year"),
            placements_by_year=("decom_year", "place"),
        ),
        _explode_measures(
            children.filter("stays > 0"),
            episodes_per_child=("'all'", "if(child IS NULL, NULL, stays)"),
            been_missing=("'all'", "been_missing"),
        ),
    )
    total = F.sum("count").over(Window.partitionBy("measure", "period"))
    return (
        measure_rows.groupBy(measure_rows.columns)
        .count()
        .withColumn("percentage", percentage(col("count"), total))
    )


def year_end_census(episodes: DataFrame, last_year: int) -> DataFrame:
    """Count care periods ``started``, ``ceased`` and still ``in_care`` per authority and ``collection_year``.

    A child's episodes that share a day are merged into one period, and a null end date is treated as open-ended.
    A collection year ends on 31 March. Each authority is reported from the year of its first start to ``last_year``.
    """
    keys = ["authority", "child"]
    max_date = lit(date.max)
    intervals = episodes.dropna(subset=[*keys, "decom_dt"]).withColumn(
        "ends", coalesce("date_ceased_dt", max_date)
    )
    # Keep one episode per child and start date so window partitions are bounded by the date range, not the row count.
    daily = (
        intervals.filter("ends >= decom_dt")
        .groupBy(*keys, "decom_dt")
        .agg(F.max("ends").alias("ends"))
    )
    child_window = Window.partitionBy(*keys).orderBy("decom_dt")
    with_max_end = daily.withColumn("reach", F.max("ends").over(child_window))
    is_start = coalesce(col("decom_dt") > lag("reach").over(child_window), lit(True))
    is_end = coalesce(
        lead("decom_dt").over(child_window) > col("reach"), col("reach") < max_date
    )
    boundaries = with_max_end.select(
        "authority",
        when(is_start, col("decom_dt")).alias("started"),
        when(is_end, col("reach")).alias("ceased"),
    )

    events = boundaries.unpivot(
        "authority", ["started", "ceased"], "event", "day"
    ).dropna()
    counts = events.groupBy(
        "authority", year(add_months("day", 9)).alias("collection_year")
    ).agg(
        expr("count_if(event = 'started') AS started"),
        expr("count_if(event = 'ceased') AS ceased"),
    )
    year_window = Window.partitionBy("authority").orderBy("collection_year")
    event_years = counts.filter(col("collection_year") <= last_year).withColumns(
        {
            "in_care": F.sum(expr("started - ceased")).over(year_window),
            "next": lead("collection_year", 1, last_year + 1).over(year_window),
        }
    )
    return event_years.withColumn(
        "year", expr("explode(sequence(collection_year, next - 1))")
    ).selectExpr(
        "authority",
        "year AS collection_year",
        "if(year = collection_year, started, 0) AS started",
        "if(year = collection_year, ceased, 0) AS ceased",
        "in_care",
    )


def authority_measures(episodes: DataFrame, missing: DataFrame) -> DataFrame:
    """Count episodes and children per authority, and rank authorities by the share of children who went missing."""
    keys = ["authority", "child"]
    episode_counts = (
        episodes.dropna(subset=keys).groupBy(*keys).agg(expr("count(*) AS stays"))
    )
    children = count_children(episode_counts, missing, "child", "child", "absences")
    authorities = children.groupBy("authority").agg(
        expr("sum(stays) AS episodes"),
        expr("count(*) AS children"),
        expr("count_if(stays > 1) AS children_multiple"),
        expr("count_if(absences > 0) AS children_missing"),
    )
    return global_rank(
        _with_missing_percentage(authorities), "missing_percentage desc", "missing_rank"
    )


def missing_by_age(header: DataFrame, missing: DataFrame) -> DataFrame:
    """Count children who went missing and their absences by age, with the mean duration in business days.

    Age comes from each child's first header row. Open absences, and those that end before they start,
    are counted but excluded from the mean duration.
    """
    children = dedupe_first(
        header.filter("child IS NOT NULL"), "child", "row_index"
    ).filter("age IS NOT NULL")
    durations = missing.selectExpr(
        "child", "if(calendar_days >= 0, business_days, NULL) AS length"
    )
    absence_stats = durations.groupBy("child").agg(
        expr("count(*) AS times"),
        expr("count(length) AS ended"),
        expr("sum(length) AS length"),
    )
    child_stats = children.join(absence_stats, "child", "left")
    age_stats = child_stats.groupBy("age").agg(
        expr("count(*) AS children"),
        expr("count(times) AS children_missing"),
        expr("coalesce(sum(times), 0) AS absences"),
        expr("try_divide(sum(length), sum(ended)) AS mean_business_days"),
    )
    return _with_missing_percentage(age_stats).selectExpr(
        "* EXCEPT (mean_business_days)", "mean_business_days"
    )


def missing_with_placement(missing: DataFrame, episodes: DataFrame) -> DataFrame:
    """Join each absence to the care episode covering its start date, and add the days in placement up to that date."""
    joined = join_covering_period(
        missing.select("row_index", "child", "mis_start_dt"),
        episodes.withColumnRenamed("row_index", "episode_row_index"),
        "child",
        at="mis_start_dt",
        start="decom_dt",
        end="date_ceased_dt",
        take=["episode_row_index", "place"],
    )
    return calendar_days_between(
        joined, "decom_dt", "mis_start_dt", "days_in_placement"
    ).drop("decom_dt")


def placement_moves(episodes: DataFrame) -> DataFrame:
    """Build a zero-filled matrix of ``moves`` between placement types from each child's consecutive episodes."""
    keys = ["from_place", "to_place"]
    valid_episodes = episodes.dropna(subset=["child", "place", "decom_dt"])
    # Keep one episode per child and start date so window partitions are bounded by the date range, not the row count.
    daily = dedupe_first(valid_episodes, ["child", "decom_dt"], "row_index")
    transitions = daily.select(
        lag("place").over(Window.partitionBy("child").orderBy("decom_dt")), "place"
    ).toDF(*keys)
    move_counts = flow_counts(
        drop_self_loops(transitions, *keys), *keys
    ).withColumnRenamed("trips", "moves")
    return densify(
        move_counts,
        pair_grid(pin(episodes.select("place").dropna().distinct()), *keys),
        keys,
    )


def _explode_measures(df: DataFrame, **measures: tuple[str, str]) -> DataFrame:
    """Emit one row per input row and measure from ``(period, value)`` SQL expressions, dropping rows with nulls."""
    stack_args = ", ".join(
        f"'{name}', string({period}), string({value})"
        for name, (period, value) in measures.items()
    )
    return df.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure, period, value)"
    ).dropna()


def _with_missing_percentage(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "missing_percentage", percentage(col("children_missing"), col("children"))
    )
