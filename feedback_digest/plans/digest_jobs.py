"""Jobs over the review feed that build samples and digests.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import session
from feedback_digest.operators import digests, reviews, sampling
from feedback_digest.sources import review_store, tables
from feedback_digest.settings import DEFAULTS

AS_OF = dt.date(2024, 1, 31)


def eligible_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions with product, rating and comment present."""
    return reviews.commented(review_store.current_reviews(spark, folder))


def review_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One digest per product from the proportional sample, written as a table at ``path`` (a
    fresh folder under the session's checkpoint folder when none is given) and read back."""
    if path is None:
        path = os.path.join(session.new_work_dir(spark, "digests"), "digests")
    return tables.write_table(digests_for(spark, folder), path)


def digests_for(spark: SparkSession, folder: str, sku=None) -> DataFrame:
    """One digest per product from the proportional sample; optionally one named product."""
    named = sku is not None and sku != ""
    if named and not review_store.in_folder(spark, folder).exists():
        versions = reviews.versions_of_product(tables.read_reviews(spark, folder), sku)
        eligible = reviews.commented(reviews.current_reviews(versions))
    else:
        eligible = eligible_reviews(spark, folder)
    return digests.digests_from_sample(sampling.proportional_sample(sampling.for_product(eligible, sku)))


def single_product_digest(spark: SparkSession, folder: str,
                          sku="NOVA-GELDOUCHEAMANDE-250ML") -> DataFrame:
    """The digest of one product, compared exactly as data; NULL or '' gives all digests."""
    return digests_for(spark, folder, sku)


def proportional_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.proportional_sample(eligible_reviews(spark, folder)).select(
        "review_id", "sku", "rating", "comment", "review_date", "recency_rank", "quota"
    )


def stratum_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratum_quotas(eligible_reviews(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    current = review_store.current_reviews(spark, folder)
    return sampling.rating_distribution(current)


def lookback_digests(spark: SparkSession, folder: str, as_of=AS_OF,
                     days: int = DEFAULTS.lookback_days) -> DataFrame:
    """Digests over the documented look-back window only."""
    eligible = sampling.within_lookback(eligible_reviews(spark, folder), as_of, days)
    return digests.digests_from_sample(sampling.proportional_sample(eligible))


def capped_sample_digests(spark: SparkSession, folder: str,
                          cap: int = DEFAULTS.per_rating_cap) -> DataFrame:
    """Digests from the balanced sample: at most ``cap`` newest reviews per product and rating."""
    return digests.digests_from_sample(sampling.capped_sample(eligible_reviews(spark, folder), cap))


def below_minimum_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with a sample too small for a summary, with their commented review count."""
    eligible = eligible_reviews(spark, folder)
    sample = sampling.proportional_sample(eligible)
    sizes = sample.groupBy("sku").agg(F.count(F.lit(1)).alias("sample_size"))
    small = sizes.filter(F.col("sample_size") < DEFAULTS.minimum_sample)
    commented = eligible.groupBy("sku").agg(F.count(F.lit(1)).alias("commented_reviews"))
    return small.join(commented, "sku", "inner").select("sku", "sample_size", "commented_reviews")


def fit_text_budget(spark: SparkSession, folder: str,
                    budget: int = DEFAULTS.text_budget) -> DataFrame:
    """Each digest's joined comments cut to the request budget, with the full text's length."""
    from feedback_digest.operators import requests

    sample = sampling.proportional_sample(eligible_reviews(spark, folder))
    return requests.fit_text_budget(digests.budget_digests(sample, budget=budget), budget).select(
        "sku", "prompt_comments", "original_length"
    )
