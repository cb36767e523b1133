"""Jobs over the stored summaries table and its freshness against the review feed and the list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedback_digest.functions.time import ntz_as_utc, session_time_zone
from feedback_digest.operators import summaries as summary_ops
from feedback_digest.plans import digest_jobs, text_jobs
from feedback_digest.plans.run_jobs import listed
from feedback_digest.sources import tables

AS_OF = dt.date(2024, 1, 31)
STALE_AFTER_DAYS = 7


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_summary_history(spark, folder)


def dedupe_same_day_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (sku, summary_date): the latest insert, with how many rows the key had."""
    return summary_ops.stored_rows(_history(spark, folder))


def latest_summary_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return summary_ops.latest_per_product(_history(spark, folder))


def theme_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return summary_ops.theme_frequency(summary_ops.latest_per_product(_history(spark, folder)))


def feature_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return summary_ops.feature_frequency(summary_ops.latest_per_product(_history(spark, folder)))


def rating_drift_between_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return summary_ops.rating_drift(summary_ops.stored_rows(_history(spark, folder)))


def summary_theme_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each product's key themes between consecutive stored summaries."""
    return summary_ops.theme_drift(summary_ops.stored_rows(_history(spark, folder)))


def sentiment_estimate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated star counts of each latest summary against the exact counts of today's sample."""
    est = summary_ops.sentiment_estimates(summary_ops.latest_per_product(_history(spark, folder)))
    true = text_jobs.sentiment_counts(spark, folder)
    joined = est.join(true, "sku", "inner")
    stars = range(5, 0, -1)
    est_total = sum((F.col(f"est_{k}") for k in stars), F.lit(0.0))
    true_total = sum((F.col(f"stars_{k}") for k in stars), F.lit(0))
    return joined.select(
        "sku",
        F.round(est_total).cast("long").alias("estimated_total"),
        true_total.cast("long").alias("actual_total"),
        summary_ops.estimate_error().cast("long").alias("abs_error"),
    )


def stale_summaries(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                    after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Listed products whose latest summary is missing or older than ``after_days``."""
    last = _history(spark, folder).groupBy("sku").agg(
        F.max("summary_date").alias("last_summary_date")
    )
    age = F.datediff(F.lit(as_of), F.col("last_summary_date")).cast("long")
    return listed(spark, folder).join(last, "sku", "left").select(
        "sku", "last_summary_date", age.alias("age_days"),
        (F.col("last_summary_date").isNull() | (age > after_days)).alias("stale"),
    )


def incremental_refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Listed products with commented reviews ingested after their latest summary was built.

    The per-product table of last build times is one row per product; the count is a join of the
    feed to it on ``sku`` followed by a grouped count, so the feed is scanned once."""
    tz = session_time_zone(spark)
    last = _history(spark, folder).groupBy("sku").agg(F.max("created_at").alias("last_created_at"))
    products = listed(spark, folder).join(last, "sku", "left")
    rated = digest_jobs.eligible_reviews(spark, folder).select("sku", "ingested_at")
    fresh = rated.join(products, "sku", "inner").filter(
        F.col("last_created_at").isNull()
        | (F.col("ingested_at") > ntz_as_utc(F.col("last_created_at"), tz))
    )
    counts = fresh.groupBy("sku", "last_created_at").agg(F.count(F.lit(1)).alias("new_reviews"))
    return counts.select("sku", "last_created_at", "new_reviews")


def late_reviews_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored summary, commented reviews dated within its period but ingested after it was built.

    A product's stored summaries are numbered by build time, and each review by how many of them were
    built before it arrived; a review that preceded them all was never missed. Reviews are then
    counted per (sku, review_date, number), and only these counts meet the stored summaries."""
    tz = session_time_zone(spark)
    stored = summary_ops.stored_rows(_history(spark, folder)).filter(
        F.col("review_period_end").isNotNull()
    ).select("sku", "summary_date", "review_period_end",
             ntz_as_utc(F.col("created_at"), tz).alias("built_at"))
    by_time = Window.partitionBy("sku").orderBy("built_at", "summary_date")
    stored = stored.withColumn("number", F.row_number().over(by_time))
    # One build time for each day of a product's history.
    builds = stored.groupBy("sku").agg(F.collect_list("built_at").alias("builds"))
    earlier = F.size(F.filter("builds", lambda built: built < F.col("ingested_at")))
    arrivals = (digest_jobs.eligible_reviews(spark, folder).select("sku", "review_date", "ingested_at")
                .join(builds, "sku").withColumn("number", earlier).filter("number > 0")
                .groupBy("sku", "review_date", "number").agg(F.count(F.lit(1)).alias("n")))
    joined = arrivals.alias("a").join(
        stored.alias("s"),
        (F.col("a.sku") == F.col("s.sku"))
        & (F.col("a.review_date") <= F.col("s.review_period_end"))
        & (F.col("a.number") >= F.col("s.number")),
        "inner",
    )
    return joined.groupBy("s.sku", "s.summary_date", "s.review_period_end").agg(
        F.sum("a.n").cast("long").alias("missed")
    ).select("sku", "summary_date", "review_period_end", "missed")


def unlisted_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Digest products missing from the product list (codes compared exactly)."""
    digests = digest_jobs.digests_for(spark, folder).select("sku", "total_reviews")
    unlisted = digests.join(listed(spark, folder), "sku", "left_anti")
    commented = digest_jobs.eligible_reviews(spark, folder).groupBy("sku").agg(
        F.count(F.lit(1)).alias("commented_reviews")
    )
    return unlisted.join(commented, "sku", "inner").select(
        "sku", "total_reviews", "commented_reviews"
    )


def sample_bias_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sample mean against the mean of every review the sample is drawn from."""
    eligible = digest_jobs.eligible_reviews(spark, folder)
    digests = digest_jobs.digests_for(spark, folder)
    full = eligible.groupBy("sku").agg(
        F.avg(F.col("rating").cast("double")).alias("full_mean"),
        F.count(F.lit(1)).alias("full_size"),
    )
    return digests.join(full, "sku", "inner").select(
        "sku", F.col("avg_rating").alias("sample_mean"),
        F.col("total_reviews").alias("sample_size"), "full_mean", "full_size",
        (F.col("avg_rating") - F.col("full_mean")).alias("bias"),
    )
