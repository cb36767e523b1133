"""Jobs over the history of reviews: stored versions, past moments, erasure and changes in time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import session
from feedback_digest.functions.text import normal_form
from feedback_digest.functions.time import ntz_as_utc, session_time_zone
from feedback_digest.operators import audits, mentions, reviews, sampling
from feedback_digest.plans.upkeep_jobs import AS_OF, named_terms
from feedback_digest.settings import DEFAULTS
from feedback_digest.sources import review_store, tables


def update_review_store(spark: SparkSession, folder: str, delivery: DataFrame | None = None) -> review_store.ReviewStore:
    """Merge a delivery, or the whole feed, into the stored table of reviews beside the tables in
    ``folder``. From then on jobs over that folder read the table instead of the feed."""
    store = review_store.in_folder(spark, folder)
    store.merge(tables.read_reviews(spark, folder) if delivery is None else delivery)
    return store


def review_history(spark: SparkSession, folder: str) -> DataFrame:
    """The period in which each version of a review was the current one, written as a stored table."""
    store = review_store.ReviewStore(spark, os.path.join(session.new_work_dir(spark, "review-history"), review_store.NAME))
    store.merge(tables.read_reviews(spark, folder))
    return store.rows().filter("valid_to IS NULL OR valid_to > ingested_at").select(
        "review_id", "version", "sku", "user_id", "rating", "comment", "review_date",
        F.col("ingested_at").alias("valid_from"), "valid_to")


def audit_stored_summaries(spark: SparkSession, folder: str, tolerance: float = 1e-6) -> DataFrame:
    """Every stored summary's statistics beside those of the sample that the reviews known when it was
    built would give."""
    built = tables.read_summary_history(spark, folder).select(
        "sku", "created_at", "summary_date", F.col("total_reviews_analyzed").alias("stored_reviews"),
        F.col("avg_rating").alias("stored_avg"), "review_period_start", "review_period_end").dropDuplicates(["sku", "created_at"]) \
        .withColumn("moment", ntz_as_utc(F.col("created_at"), session_time_zone(spark)))
    samples = audits.samples_as_of(review_store.versions(spark, folder), built.select("sku", "moment"))
    reproduced = ((F.col("reviews") >= DEFAULTS.minimum_sample) & (F.col("reviews") == F.col("stored_reviews"))
                  & F.col("first_date").eqNullSafe(F.col("review_period_start"))
                  & F.col("last_date").eqNullSafe(F.col("review_period_end"))
                  & (F.abs(F.col("avg_rating") - F.col("stored_avg")) <= tolerance))
    return built.join(samples, ["sku", "moment"], "left").select(
        "sku", "created_at", "summary_date", "stored_reviews", "stored_avg",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("expected_reviews"), F.col("avg_rating").alias("expected_avg"),
        F.col("first_date").alias("expected_start"), F.col("last_date").alias("expected_end"),
        F.coalesce(reproduced, F.lit(False)).alias("reproduced"))


def erase_reviewer_data(spark: SparkSession, folder: str, accounts: Column | None = None,
                        path: str | None = None) -> DataFrame:
    """Erase all versions of the reviews that an account to erase has written, and list the stored
    summaries that may rest on them, with whether the product can still have a new one.

    ``accounts`` tells by ``user_id`` who is erased, by default every twentieth account. The remaining
    reviews are written as a table at ``path`` (a fresh folder when none is given)."""
    accounts = F.col("user_id") % 20 == 0 if accounts is None else accounts
    feed = tables.read_reviews(spark, folder)
    work = session.new_work_dir(spark, "erased-reviews")
    ids = tables.write_table(feed.filter(accounts).select("review_id").distinct(), os.path.join(work, "ids"))
    remaining = tables.write_table(feed.join(ids, "review_id", "left_anti").select(feed.columns),
                                   path or os.path.join(work, "reviews"))
    gone = reviews.commented(feed.join(ids, "review_id", "left_semi")).select("sku", "review_id", "review_date", "ingested_at")
    built = tables.read_summary_history(spark, folder).select(
        "sku", "created_at", "summary_date", "review_period_start", "review_period_end").dropDuplicates(["sku", "created_at"])
    day, at = F.col("review_date"), ntz_as_utc(F.col("created_at"), session_time_zone(spark))
    used = ((F.col("ingested_at") <= at) & F.coalesce(day >= F.col("review_period_start"), F.lit(True))
            & F.coalesce(day <= F.col("review_period_end"), F.lit(True)))
    sizes = sampling.stratum_quotas(reviews.commented(reviews.current_reviews(remaining))).groupBy("sku") \
        .agg((F.sum("quota") >= DEFAULTS.minimum_sample).alias("rebuild"))
    return (gone.join(built, "sku").filter(used).groupBy("sku", "created_at", "summary_date")
            .agg(F.countDistinct("review_id").alias("erased_reviews")).join(sizes, "sku", "left")
            .select("sku", "created_at", "summary_date", "erased_reviews", F.coalesce("rebuild", F.lit(False)).alias("rebuild")))


def rating_change_points(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The date on which each product's ratings changed most, and their means before and since."""
    rated = reviews.rated(review_store.current_reviews(spark, folder)).filter(F.col("review_date") <= F.lit(as_of))
    return audits.change_points(rated)


def theme_rating_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and theme, the mean rating of reviews that mention the theme and of those that
    don't. Themes are those that any product's latest summary names."""
    themes = named_terms(spark, folder).filter("kind = 'theme'").select("term").distinct()
    rated = reviews.commented(review_store.current_reviews(spark, folder)).filter(reviews.valid_rating()).select(
        "sku", "rating", normal_form(F.col("comment")).alias("text"))
    totals = rated.groupBy("sku").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    found = mentions.mentioned_terms(rated, themes).groupBy("sku", "term").agg(
        F.count("*").alias("mentions"), F.sum("rating").alias("stars_with"))
    others = F.col("n") - F.col("mentions")
    return found.join(totals, "sku").select(
        "sku", F.col("term").alias("theme"), "mentions", others.alias("others"),
        (F.col("stars_with") / F.col("mentions")).alias("avg_with"),
        F.when(others > 0, (F.col("stars") - F.col("stars_with")) / others).alias("avg_without"))
