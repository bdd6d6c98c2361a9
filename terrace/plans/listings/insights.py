"""Listings analytics: entity resolution for relisted cats, and adoption scoring to prioritize promotion."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from terrace.functions.values import band_label
from terrace.operators.graphs import connected_components
from terrace.operators.models import score_by_categories
from terrace.operators.skew import SkewAwareLookup
from terrace.plans.listings.dashboard import FACETS, FLAGS, select_dashboard_listings
from terrace.runtime import pin

# Additional pictures have diminishing returns, so the model uses buckets instead of the raw count.
_PICTURE_BANDS = ((1, "none"), (3, "1 or 2"), (6, "3 to 5"), (inf, "6 or more"))
_FEATURES = (*FACETS, *FLAGS, "pictures")


def relisted_groups(records: DataFrame) -> DataFrame:
    """Group ids connected by shared pictures, and return each id with its ``group_id`` and ``group_size``.

    Placeholder thumbnails on listings without pictures are ignored. Each id is linked only to the minimum
    id with the same picture, which yields the same connected components without generating all pairs.
    """
    records_with_id = records.filter("id IS NOT NULL")
    records_with_picture = records_with_id.filter(
        "attributes.pictureCount > 0 AND attributes.pictureThumbnailUrl != ''"
    )
    thumbnails = pin(
        records_with_picture.selectExpr(
            "id", "attributes.pictureThumbnailUrl AS url"
        ).distinct()
    )
    shared_urls = (
        thumbnails.groupBy("url")
        .agg(expr("min(id) AS lowest"), expr("count(*) AS ids"))
        .filter("ids > 1")
    )
    edges = (
        SkewAwareLookup(shared_urls, "url")
        .join(thumbnails, "inner", spread_by="id")
        .select("id", "lowest")
    )
    return connected_components(records_with_id.select("id").distinct(), edges).toDF(
        "id", "group_id", "group_size"
    )


def adoption_scores(listings: DataFrame) -> DataFrame:
    """Return each listing's ``split``, ``label`` (adoption pending) and predicted ``probability``.

    Labelled ids ending in 0 or 5 are held out as the ``test`` set; the other labelled ids form the training set.
    Null feature values are treated as a separate category.
    """
    features = select_dashboard_listings(listings).withColumn(
        "pictures", band_label(col("pictureCount"), _PICTURE_BANDS)
    )
    dataset = pin(
        features.selectExpr(
            "id",
            "attributes_isadoptionpending AS label",
            "if(label IS NULL, 'unlabelled', if(right(id, 1) IN ('0', '5'), 'test', 'train')) AS split",
            *[
                f"coalesce('is ' || string({name}), 'missing') AS {name}"
                for name in _FEATURES
            ],
        )
    )
    scored = score_by_categories(
        dataset, dataset.filter("split = 'train'"), "label", _FEATURES
    )
    return scored.select("id", "split", "label", "probability")
