"""Current versions of reviews and per-row defect flags.

The feed delivers exact repeats and later versions of a review (same ``review_id``, later
``ingested_at``). Every job that counts or samples reviews starts from :func:`current_reviews`,
one row per ``review_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.functions.time import utc_date

REVIEW_COLUMNS = ["review_id", "sku", "user_id", "rating", "comment", "review_date", "ingested_at"]

# Which version of a review is current: the latest delivery; ties go to the higher rating and
# then the greater comment (NULL last). The remaining columns only make the pick deterministic.
def version_order() -> list[Column]:
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("comment").desc_nulls_last(),
        F.col("sku").desc_nulls_last(),
        F.col("user_id").desc_nulls_last(),
        F.col("review_date").desc_nulls_last(),
    ]


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its current version.

    A window ranked per ``review_id`` shuffles once on the id, which is never skewed (a review has
    a handful of versions); exact repeats fall out because they rank next to each other.
    """
    w = Window.partitionBy("review_id").orderBy(*version_order())
    return (
        reviews.select(*REVIEW_COLUMNS)
        .withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def versions_of_product(reviews: DataFrame, sku: str) -> DataFrame:
    """Every version of the reviews that name ``sku`` in at least one version.

    The current version of a review can only be of ``sku`` if one of its versions is, so this
    keeps exactly the rows :func:`current_reviews` needs to answer for one product. The id list is
    found from a pushed-down scan of two columns; for an ordinary product it is small enough for
    the planner to broadcast, and only that product's rows reach the version window's shuffle.
    """
    ids = reviews.filter(F.col("sku") == F.lit(sku)).select("review_id").distinct()
    return reviews.join(ids, "review_id", "left_semi")


def latest_versions(reviews: DataFrame) -> DataFrame:
    """Current version of every review plus ``versions``, its number of distinct rows."""
    distinct_rows = reviews.select(*REVIEW_COLUMNS).distinct()
    w_rank = Window.partitionBy("review_id").orderBy(*version_order())
    w_all = Window.partitionBy("review_id")
    return (
        distinct_rows.withColumn("_version_rank", F.row_number().over(w_rank))
        .withColumn("versions", F.count(F.lit(1)).over(w_all))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def first_issue(session_time_zone: str) -> Column:
    """The first defect of a review row, or NULL when it has none."""
    rating = F.col("rating")
    return (
        F.when(F.col("sku").isNull(), F.lit("null_sku"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when((rating < 1) | (rating > 5), F.lit("rating_out_of_range"))
        .when(F.col("comment").isNull(), F.lit("null_comment"))
        .when(F.col("review_date").isNull(), F.lit("null_date"))
        .when(
            F.col("review_date") > utc_date(F.col("ingested_at"), session_time_zone),
            F.lit("future_date"),
        )
    )


def flag_issues(reviews: DataFrame, session_time_zone: str) -> DataFrame:
    """Every row, repeats included, with ``issue``: its first defect or NULL."""
    return reviews.select(*REVIEW_COLUMNS, first_issue(session_time_zone).alias("issue"))


def commented(current: DataFrame) -> DataFrame:
    """Reviews that can be sampled: product, rating and comment present (empty text counts)."""
    return current.filter(
        F.col("sku").isNotNull() & F.col("rating").isNotNull() & F.col("comment").isNotNull()
    )


def with_sku(current: DataFrame) -> DataFrame:
    return current.filter(F.col("sku").isNotNull())


def commented_by_product(current: DataFrame) -> DataFrame:
    """Reviews with a product and a comment (the rating may be missing)."""
    return current.filter(F.col("sku").isNotNull() & F.col("comment").isNotNull())


def valid_rating(rating: Column = None) -> Column:
    rating = F.col("rating") if rating is None else rating
    return rating.between(1, 5)


def rated(current: DataFrame) -> DataFrame:
    """Reviews with a rating of 1 to 5, a product and a date; the comment may be missing."""
    return current.filter(
        valid_rating() & F.col("sku").isNotNull() & F.col("review_date").isNotNull()
    )


def brand(sku: Column = None) -> Column:
    """The brand of a product code: its text before the first '-', or the whole code."""
    sku = F.col("sku") if sku is None else sku
    return F.substring_index(sku, "-", 1)
