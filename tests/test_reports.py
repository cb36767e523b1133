"""Catalogue reports compared with reference SQL run by DuckDB over the same tables."""

import pytest

from feedback_digest import sql
from feedback_digest.plans import report_jobs

from oracle import assert_same

EXACT = [
    "top_products_by_volume", "hot_product_share", "product_volume_pareto",
    "comment_length_stats", "empty_comment_report", "arrival_lag_profile", "reviewer_activity",
    "review_quality_report", "duplicate_review_report", "daily_rating_trend", "rolling_30d_rating",
    "monthly_rating_cube", "rating_pivot_by_month", "brand_rating_rollup", "rating_percentiles",
    "low_rating_spikes", "scan_reviews", "review_latest_versions",
]


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_reference_sql(spark, sf001, name):
    df = getattr(report_jobs, name)(spark, sf001)
    assert_same(df, sf001, sql.load(name))


@pytest.mark.parametrize("name", ["duplicate_review_report", "empty_comment_report",
                                  "review_quality_report", "scan_reviews"])
def test_report_on_odd_rows(spark, odd, name):
    df = getattr(report_jobs, name)(spark, odd)
    assert_same(df, odd, sql.load(name))


def test_latest_versions_are_written_keyed_by_review_id(spark, sf001, tmp_path):
    path = str(tmp_path / "reviews")
    written = report_jobs.review_latest_versions(spark, sf001, path)
    table = spark.read.parquet(path)
    assert table.count() == table.select("review_id").distinct().count() == written.count()
