"""Text-mining jobs over the review feed: copies, rings, vocabulary, similar products and models.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame. They all
start from the current version of every review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedback_digest.operators import copies, extractive, reviews, sampling, text_models, vocabulary
from feedback_digest.plans.text_jobs import digest_sample
from feedback_digest.sources import review_store, tables


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return review_store.current_reviews(spark, folder)


def copied_comments(spark: SparkSession, folder: str) -> DataFrame:
    return copies.copied_comments(_current(spark, folder))


def reviewer_rings(spark: SparkSession, folder: str) -> DataFrame:
    return copies.reviewer_rings(_current(spark, folder))


def near_duplicate_comments(spark: SparkSession, folder: str) -> DataFrame:
    return copies.near_duplicate_comments(_current(spark, folder))


def reviewer_trust_weights(spark: SparkSession, folder: str) -> DataFrame:
    return copies.reviewer_trust_weights(_current(spark, folder))


def trust_weighted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder)
    return copies.trust_weighted_ratings(current, copies.reviewer_trust_weights(current))


def trust_weighted_sample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """The proportional sample of reviews admitted by their account's trust, which keeps copy rings
    out of digests. ``admitted`` is the number of admitted reviews in the stratum."""
    eligible = reviews.commented(_current(spark, folder))
    admitted = sampling.admitted_by_trust(eligible, copies.distrusted_accounts(eligible), seed)
    return sampling.proportional_sample(admitted, size_column="admitted").select(
        "review_id", "sku", "user_id", "rating", "comment", "review_date", "recency_rank", "quota", "trust", "admitted")


def approx_top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return vocabulary.top_terms(_current(spark, folder), tables.read_stop_terms(spark, folder), k)


def term_frequency_by_rating(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return vocabulary.term_frequency_by_rating(
        _current(spark, folder), tables.read_stop_terms(spark, folder), k)


def bigram_phrases(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return vocabulary.bigram_phrases(_current(spark, folder), tables.read_stop_terms(spark, folder), k)


def product_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest products of every digest product by the terms of their sampled reviews."""
    ds = digest_sample(spark, folder)
    terms = extractive.sample_terms(ds.sample, tables.read_stop_terms(spark, folder))
    return vocabulary.similar_products(vocabulary.product_term_sets(terms))


def polarity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return text_models.polarity_classifier(_current(spark, folder))


def rating_from_text(spark: SparkSession, folder: str) -> DataFrame:
    return text_models.rating_from_text(_current(spark, folder))


def rating_text_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return text_models.rating_text_mismatch(_current(spark, folder))


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return text_models.topic_clusters(_current(spark, folder), tables.read_stop_terms(spark, folder))


def lda_topics(spark: SparkSession, folder: str) -> DataFrame:
    return text_models.lda_topics(_current(spark, folder), tables.read_stop_terms(spark, folder))
