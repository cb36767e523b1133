"""Text-mining jobs: reference SQL, brute-force checks and held-out model quality."""

import pytest
from pyspark.sql import functions as F

from feedback_digest import sql
from feedback_digest.operators.graphs import connected_components
from feedback_digest.plans import mining_jobs

from oracle import assert_same, duck, spark_rows

EXACT = ["copied_comments", "approx_top_terms", "term_frequency_by_rating", "bigram_phrases",
         "product_similarity"]


@pytest.mark.parametrize("name", ["copied_comments", "bigram_phrases", "term_frequency_by_rating"])
def test_mining_on_odd_rows(spark, odd, name):
    assert_same(getattr(mining_jobs, name)(spark, odd), odd, sql.load(name))


def test_near_duplicates_against_exact_pairs(spark, sf001):
    got = {(a, b): s for a, b, s in spark_rows(mining_jobs.near_duplicate_comments(spark, sf001))}
    exact = {(a, b): s for a, b, s in duck(sf001).execute(sql.load("near_duplicate_pairs_exact")).fetchall()}
    assert got, "no pairs found"
    for pair, s in got.items():
        assert pair[0] < pair[1]
        assert pair in exact and round(exact[pair], 6) == round(s, 6), pair
    strong = [p for p, s in exact.items() if s >= 0.9]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.95 * len(strong)


def test_connected_components_on_a_small_graph(spark):
    # A long chain, a triangle, a star and a single edge, written in scrambled order.
    chain = [(i + 1, i) for i in range(100, 140)]
    edges = chain + [(7, 9), (9, 8), (8, 7), (50, 51), (50, 52), (53, 50), (2, 3)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = dict(spark_rows(connected_components(df, "src", "dst")))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {node: find(node) for node in parent}
    assert got == want


def test_polarity_classifier_quality(spark, sf001):
    scored = mining_jobs.polarity_classifier(spark, sf001)
    rows = spark_rows(scored)
    assert all(0.0 <= p <= 1.0 for _, _, _, p in rows)
    accuracy = sum(1 for _, y, yhat, _ in rows if y == yhat) / len(rows)
    train = duck(sf001).execute(
        "WITH " + sql.CURRENT_REVIEWS_CTE.lstrip() + " SELECT avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) "
        "FROM current_reviews WHERE rating IN (1, 2, 4, 5) AND comment IS NOT NULL "
        "AND review_id % 10 <> 0").fetchone()[0]
    majority = sum(1 for _, y, _, _ in rows if y == (train >= 0.5)) / len(rows)
    assert accuracy >= 0.85
    assert accuracy >= majority + 0.05


def test_rating_from_text_quality(spark, sf001):
    rows = spark_rows(mining_jobs.rating_from_text(spark, sf001))
    assert all(1.0 <= p <= 5.0 for _, _, p in rows)
    mean = duck(sf001).execute(
        "WITH " + sql.CURRENT_REVIEWS_CTE.lstrip() + " SELECT avg(rating) FROM current_reviews "
        "WHERE rating BETWEEN 1 AND 5 AND comment IS NOT NULL AND review_id % 10 <> 0 "
        "AND len(string_split(trim(comment), ' ')) >= 3").fetchone()[0]
    mae = sum(abs(r - p) for _, r, p in rows) / len(rows)
    baseline = sum(abs(r - mean) for _, r, _ in rows) / len(rows)
    assert mae <= 0.8 * baseline


def test_topic_jobs_cover_every_review_once(spark, sf0001):
    topics = mining_jobs.topic_clusters(spark, sf0001)
    assert topics.count() == topics.select("review_id").distinct().count()
    mixture = mining_jobs.lda_topics(spark, sf0001)
    sums = mixture.groupBy("sku").agg(F.sum("weight").alias("w")).collect()
    assert sums and all(abs(r["w"] - 1.0) < 1e-6 for r in sums)
