"""Catalogue reports as jobs: each takes a session and the folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import session
from feedback_digest.functions.time import session_time_zone
from feedback_digest.operators import reports, reviews
from feedback_digest.sources import review_store, tables


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return review_store.current_reviews(spark, folder)


def top_products_by_volume(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return reports.top_products_by_volume(_current(spark, folder), k)


def hot_product_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hot_product_share(tables.read_reviews(spark, folder))


def product_volume_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_volume_pareto(_current(spark, folder))


def comment_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.comment_length_stats(_current(spark, folder))


def empty_comment_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.empty_comment_report(_current(spark, folder))


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.arrival_lag_profile(tables.read_reviews(spark, folder), session_time_zone(spark))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reviewer_activity(_current(spark, folder))


def review_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_quality_report(_current(spark, folder), session_time_zone(spark))


def duplicate_review_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_review_report(tables.read_reviews(spark, folder))


def daily_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_rating_trend(_current(spark, folder))


def rolling_30d_rating(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_rating(_current(spark, folder), 30)


def monthly_rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_rating_cube(_current(spark, folder))


def rating_pivot_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_pivot_by_month(_current(spark, folder))


def brand_rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_rating_rollup(_current(spark, folder))


def rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_percentiles(_current(spark, folder))


def low_rating_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_rating_spikes(_current(spark, folder))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_reviewers(_current(spark, folder))


def approx_comment_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_comment_length_quantiles(_current(spark, folder))


def bernoulli_review_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    return reports.bernoulli_sample(_current(spark, folder), fraction, seed)


def scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row with its first defect; the schema is checked when the table is read. Rows
    with a defect are also written to a quarantine table, partitioned by defect."""
    flagged = reviews.flag_issues(tables.read_reviews(spark, folder), session_time_zone(spark))
    write_quarantine(flagged, os.path.join(session.new_work_dir(spark, "quarantine"), "reviews"))
    return flagged


def review_latest_versions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The current version of every review, written as a table keyed by ``review_id`` at ``path``
    (a fresh folder under the session's checkpoint folder when none is given) and read back.

    The version window already hash-partitions the rows by ``review_id``; each file is written
    sorted on it, so the table is clustered by key without another shuffle."""
    if path is None:
        path = os.path.join(session.new_work_dir(spark, "latest-versions"), "reviews")
    current = reviews.latest_versions(tables.read_reviews(spark, folder))
    return tables.write_table(current, path, sort_within=["review_id"])


def write_quarantine(flagged: DataFrame, path: str) -> None:
    """Append the rows that carry a defect to the quarantine table at ``path``."""
    flagged.filter(F.col("issue").isNotNull()).write.mode("append").partitionBy("issue").parquet(path)
