"""Listings dashboard metrics, computed from one flattened row per listing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count_distinct,
    explode,
    expr,
    lit,
    nullif,
)

from terrace.operators import measures
from terrace.operators.cleaning import coerce_numeric
from terrace.operators.columns import ensure_columns, union_labelled
from terrace.operators.filters import ALL, filter_facets
from terrace.operators.joins import densify, expand_over
from terrace.runtime import pin

# Filterable attributes, age groups in display order, and boolean flags reported as rates.
FACETS = ("ageGroup", "sex", "activityLevel")
AGE_GROUPS = ("Baby", "Young", "Adult", "Senior")
FLAGS = ("isKidsOk", "isCatsOk", "isDogsOk", "isHouseTrained", "isSpecialNeeds")

_ATTRIBUTE_TYPES = {
    **dict.fromkeys((*FACETS, "name", "breedPrimary"), "string"),
    **dict.fromkeys(FLAGS, "boolean"),
    "pictureCount": "bigint",
}
_KPIS = ("total", "breeds", "special_needs", "with_pictures")


def select_dashboard_listings(
    listings: DataFrame, selections: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter listings by the selected :data:`FACETS` values and restore the dashboard attributes' source names.

    Attributes missing from the feed are added as null columns, with a warning.
    """
    renames = {f"attributes_{name.lower()}": name for name in _ATTRIBUTE_TYPES}
    conformed = ensure_columns(
        listings, {column: _ATTRIBUTE_TYPES[name] for column, name in renames.items()}
    )
    return filter_facets(conformed.withColumnsRenamed(renames), selections or {})


def listings_report(
    listings: DataFrame, selections: Mapping[str, str] | None = None, top_k: int = 10
) -> DataFrame:
    """Return ``panel``, ``label`` and ``value`` for every dashboard metric, applying the same filters to all."""
    filtered = pin(
        select_dashboard_listings(listings, selections).select(
            *FACETS, *FLAGS, "breedPrimary", "pictureCount"
        )
    )
    kpis = measures.summary_kpis(
        filtered, "breedPrimary", "isSpecialNeeds", "pictureCount"
    ).toDF(*_KPIS)
    panels = {
        "kpi": kpis.unpivot([], None, "label", "value"),
        "age": measures.ordered_category_counts(filtered, "ageGroup", AGE_GROUPS).drop(
            "place"
        ),
        "sex": measures.frequency_share_filled(
            filtered, "sex", "sex", "Unknown"
        ).select("value", "percentage"),
        "breed": measures.top_k_frequent(filtered, "breedPrimary", top_k),
        "activity": measures.category_counts(filtered, "activityLevel"),
        "flags": measures.flag_rates(filtered, FLAGS),
    }
    return union_labelled(
        {panel: metrics.toDF("label", "value") for panel, metrics in panels.items()},
        "panel",
    )


def facet_cube(listings: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of the three facets, including ``All`` and combinations with no matches."""
    coerced = coerce_numeric(
        select_dashboard_listings(listings), ["isSpecialNeeds", "pictureCount"]
    )
    # Pre-aggregate before exploding, since each listing matches up to eight filter combinations.
    aggregated = pin(
        coerced.groupBy(
            *[nullif(facet, lit(ALL)).alias(facet) for facet in FACETS], "breedPrimary"
        ).agg(
            expr("count(*) AS total"),
            expr("bigint(sum(isSpecialNeeds)) AS special_needs"),
            expr("count_if(pictureCount > 0) AS with_pictures"),
        )
    )
    exploded = aggregated
    for facet in FACETS:
        exploded = exploded.withColumn(
            facet, explode(array_compact(array(facet, lit(ALL))))
        )
    counts = exploded.groupBy(*FACETS).agg(
        F.sum("total"),
        count_distinct("breedPrimary"),
        F.sum("special_needs"),
        F.sum("with_pictures"),
    )
    all_option = aggregated.sparkSession.tvf.explode(lit([ALL]))
    facet_values = [
        aggregated.select(facet).dropna().union(all_option).distinct()
        for facet in FACETS
    ]
    return densify(
        counts.toDF(*FACETS, *_KPIS), reduce(expand_over, facet_values), FACETS
    )
