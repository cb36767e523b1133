"""Jobs over the history of reviews against reference SQL, and the stored table of reviews. Rows that
the tests write themselves are made up."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from feedback_digest import sql
from feedback_digest.operators import mentions, reviews
from feedback_digest.plans import digest_jobs, history_jobs, report_jobs, upkeep_jobs
from feedback_digest.sources.review_store import ReviewStore
from oracle import assert_same
from tables_by_hand import review, write_tables

D = dt.datetime


@pytest.mark.parametrize("name,table", [
    *itertools.product(["review_history", "audit_stored_summaries", "erase_reviewer_data", "rating_change_points"], ["sf001", "odd"]),
    ("theme_rating_impact", "sf001")])
def test_job_matches_reference_sql(spark, request, name, table):
    folder = request.getfixturevalue(table)
    assert_same(getattr(history_jobs, name)(spark, folder), folder, sql.load(name))


def rows(df):
    return sorted((tuple(r) for r in df.select(*reviews.REVIEW_COLUMNS).collect()), key=str)


def test_store_merged_day_by_day_equals_the_feed(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/reviews.parquet")
    store = ReviewStore(spark, str(tmp_path / "store"), block_ids=5000)
    cuts = [D(2021, 1, 1), D(2023, 6, 1), D(2024, 1, 25), D(2024, 1, 30), D(2030, 1, 1)]
    touched = []
    for first, last in zip(cuts, cuts[1:]):
        part = feed.filter((F.col("ingested_at") >= F.lit(first)) & (F.col("ingested_at") < F.lit(last)))
        touched.append(store.merge(part))
        touched[-1] |= store.merge(part)  # merged twice
        assert rows(store.current()) == rows(reviews.current_reviews(feed.filter(F.col("ingested_at") < F.lit(last))))
    assert len(touched[0]) > 2 * len(touched[-1])  # a day's delivery leaves most blocks alone
    whole = {r.review_id: r.versions for r in reviews.latest_versions(feed).collect()}
    assert {r.review_id: r.versions for r in store.current().collect()} == whole
    past = D(2023, 3, 5, 12)
    assert rows(store.as_of(past)) == rows(reviews.current_reviews(feed.filter(F.col("ingested_at") <= F.lit(past))))


def test_readers_keep_the_files_they_began_with(spark, tmp_path):
    columns = "review_id long, sku string, user_id long, rating long, comment string, review_date date, ingested_at timestamp"
    store = ReviewStore(spark, str(tmp_path / "store"))
    assert not store.exists() and store.current().count() == 0
    store.merge(spark.createDataFrame([(1, "A", 1, 5, "old", None, D(2024, 1, 1))], columns))
    before = store.current()
    store.merge(spark.createDataFrame([(1, "A", 1, 2, "new", None, D(2024, 1, 2))], columns))
    assert [r.comment for r in before.collect()] == ["old"] and [r.comment for r in store.current().collect()] == ["new"]


def test_jobs_read_the_store_without_a_shuffle_by_review(spark, tmp_path, sf0001):
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("reviews", "summary_history")}
    folder = str(tmp_path)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    jobs = [report_jobs.top_products_by_volume, digest_jobs.digests_for, upkeep_jobs.summary_freshness_lag,
            digest_jobs.single_product_digest, history_jobs.audit_stored_summaries, history_jobs.rating_change_points]
    from_feed = [sorted(map(str, job(spark, folder).collect())) for job in jobs]
    history_jobs.update_review_store(spark, folder)
    assert [sorted(map(str, job(spark, folder).collect())) for job in jobs] == from_feed
    for job in jobs:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(review_id" not in plan and "Exchange" in plan


def test_erased_reviews_are_gone_from_the_table(spark, tmp_path):
    at = D(2024, 1, 3)
    folder = write_tables(spark, tmp_path / "t", reviews=[
        review(1, user=20, at=at), review(1, user=3, at=D(2024, 1, 4)), review(2, user=3, at=at), review(2, user=3, at=at),
        review(3, user=None, at=at)])
    path = str(tmp_path / "kept")
    assert history_jobs.erase_reviewer_data(spark, folder, path=path).collect() == []
    assert sorted(r.review_id for r in spark.read.parquet(path).collect()) == [2, 2, 3]


def test_mentions_of_terms_without_words(spark):
    texts = spark.createDataFrame([(1, "2100% naturel, anti-âge"), (2, "100 % et anti âge"), (3, ""), (4, "a+b c++")], "id long, text string")
    terms = spark.createDataFrame([("100%",), ("anti-âge",), ("âge",), ("nature",), ("+",), ("c++",)], "term string")
    got = {(r.id, r.term) for r in mentions.mentioned_terms(texts, terms).collect()}
    assert got == {(1, "100%"), (1, "anti-âge"), (1, "âge"), (2, "âge"), (4, "+"), (4, "c++")}
