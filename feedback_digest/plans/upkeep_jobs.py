"""Jobs that keep the stored tables current and consistent, and that judge the stored summaries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedback_digest import session
from feedback_digest.functions.text import nfc, normal_form, review_terms, strip_space
from feedback_digest.functions.time import ntz_as_utc, session_time_zone, utc_timestamp_literal
from feedback_digest.operators import mentions, summaries
from feedback_digest.plans.run_jobs import listed, load_product_list
from feedback_digest.sources import review_store, tables

AS_OF = dt.date(2024, 1, 31)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return review_store.current_reviews(spark, folder)


def summary_freshness_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how long its newest commented review waited for a summary built after it; NULL
    while there is none."""
    newest = (_current(spark, folder).filter("sku IS NOT NULL AND rating IS NOT NULL AND comment IS NOT NULL")
              .groupBy("sku").agg(F.max("ingested_at").alias("newest_review_at")))
    built = tables.read_summary_history(spark, folder).select("sku", "created_at").distinct()
    instant = ntz_as_utc(F.col("created_at"), session_time_zone(spark))
    covered = F.min(F.when(instant >= F.col("newest_review_at"), F.col("created_at")))
    hours = (F.unix_micros(ntz_as_utc(F.col("covered_at"), session_time_zone(spark)))
             - F.unix_micros("newest_review_at")) / F.lit(3.6e9)
    return (newest.join(built, "sku", "left").groupBy("sku", "newest_review_at").agg(covered.alias("covered_at"))
            .select("sku", "newest_review_at", "covered_at", hours.alias("lag_hours")))


def repair_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product code with the spelling that its product's reviews use most. The review feed with
    repaired codes is written as a table."""
    feed = tables.read_reviews(spark, folder)
    no, yes = F.lit(False), F.lit(True)

    def codes(rows: DataFrame, in_list: Column, in_history: Column) -> DataFrame:
        return rows.select(F.col("sku").alias("code")).distinct().select(
            "code", F.lit(0).cast("long").alias("n"), in_list.alias("listed"), in_history.alias("summarised"))

    found = (feed.groupBy(F.col("sku").alias("code")).agg(F.count("*").alias("n"))
             .select("code", "n", no.alias("listed"), no.alias("summarised"))
             .unionByName(codes(load_product_list(spark, folder), yes, no))
             .unionByName(codes(tables.read_model_replies(spark, folder), no, no))
             .unionByName(codes(tables.read_summary_history(spark, folder), no, yes))
             .filter(F.col("code").isNotNull()).groupBy("code")
             .agg(F.sum("n").alias("review_rows"), F.max("listed").alias("listed"), F.max("summarised").alias("summarised")))
    product = Window.partitionBy(F.lower(strip_space(nfc(F.col("code"))))).orderBy(
        F.desc("review_rows"), F.length("code"), "code")
    work = session.new_work_dir(spark, "product-codes")
    repaired = tables.write_table(found.withColumn("canonical", F.first("code").over(product)).select(
        "code", "canonical", "review_rows", "listed", "summarised"), os.path.join(work, "codes"))
    wrong = repaired.filter("code != canonical").select(F.col("code").alias("sku"), "canonical")
    feed.join(wrong, "sku", "left").withColumn("sku", F.coalesce("canonical", "sku")) \
        .select(feed.columns).write.parquet(os.path.join(work, "reviews"))
    return repaired


def merge_daily_reviews(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 1, 31)) -> DataFrame:
    """What the delivery since ``cutoff`` changed in the stored table of reviews, one row for each
    delivered review. The table is first filled with what had arrived before, in a fresh folder."""
    feed = tables.read_reviews(spark, folder)
    early = F.col("ingested_at") < utc_timestamp_literal(cutoff)
    store = review_store.ReviewStore(spark, os.path.join(session.new_work_dir(spark, "merged-reviews"), review_store.NAME))
    store.merge(feed.filter(early))
    return merge_delivery(store, feed.filter(~early))


def merge_delivery(store: review_store.ReviewStore, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the store and tell, for each delivered review, what it changed."""
    before = store.rows()
    touched = store.merge(delivery)
    old = before.filter("valid_to IS NULL").alias("old")  # still the files from before the merge
    new = store.current(touched).join(delivery.select("review_id").distinct(), "review_id", "left_semi").alias("new")
    same = F.lit(True)
    for name in ("sku", "user_id", "rating", "comment", "review_date"):
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    known = F.col("old.review_id").isNotNull()
    return new.join(old, F.col("old.review_id") == F.col("new.review_id"), "left").select(
        "new.review_id", F.when(~known, "new").when(same, "repeated").otherwise("edited").alias("change"), "new.sku",
        F.col("old.rating").alias("old_rating"), F.col("new.rating").alias("new_rating"),
        (known & ~F.col("old.comment").eqNullSafe(F.col("new.comment"))).alias("text_changed"))


def publish_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What each listed product's page shows: its newest usable summary and its current star counts.
    The pages are written as a table."""
    said = strip_space(F.col("global_analysis"))
    shown = summaries.latest_per_product(
        tables.read_summary_history(spark, folder).filter((said != "") & (said != "N/A")))
    texts = ["summary_date", "global_analysis", "positive_summary", "negative_summary"]
    shown = shown.select("sku", *texts, summaries.label_set(F.col("key_themes")).alias("key_themes"), "standout_features")
    stars = _current(spark, folder).filter(F.col("rating").between(1, 5)).groupBy("sku").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.array(*[F.count_if(F.col("rating") == k) for k in range(5, 0, -1)]).alias("stars"))
    none = F.array(*[F.lit(0).cast("long")] * 5)
    pages = (listed(spark, folder).join(shown, "sku", "left").join(stars, "sku", "left")
             .filter("summary_date IS NOT NULL OR ratings IS NOT NULL")
             .select("sku", *texts, "key_themes", "standout_features", F.coalesce("ratings", F.lit(0)).alias("ratings"),
                     "avg_rating", F.coalesce("stars", none).alias("stars")))
    return tables.write_table(pages, os.path.join(session.new_work_dir(spark, "product-pages"), "pages"))


def named_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(sku, kind, term) of the themes and features that each product's latest summary names."""
    latest = summaries.latest_per_product(tables.read_summary_history(spark, folder))
    named = [latest.select("sku", F.lit(kind).alias("kind"), F.explode(column).alias("element"))
             for kind, column in (("theme", "key_themes"), ("feature", "standout_features"))]
    return named[0].unionByName(named[1]).select("sku", "kind", normal_form(F.col("element")).alias("term")) \
        .filter("term != ''").distinct()


def summary_grounding_check(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a product's reviews mention each theme and feature of its latest summary, whole
    words and without regard to case, spacing or accent form."""
    terms = named_terms(spark, folder)
    texts = _current(spark, folder).filter("sku IS NOT NULL AND comment IS NOT NULL").select(
        "sku", normal_form(F.col("comment")).alias("text"))
    found = texts.join(terms, "sku").filter(mentions.mentions(F.col("text"), F.col("term"))) \
        .groupBy("sku", "kind", "term").agg(F.count("*").alias("mentions"))
    return (terms.join(texts.groupBy("sku").agg(F.count("*").alias("reviews")), "sku", "left")
            .join(found, ["sku", "kind", "term"], "left").fillna(0, ["reviews", "mentions"])
            .select("sku", "kind", "term", "reviews", "mentions", (F.col("mentions") > 0).alias("supported")))


def emerging_complaints(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = 30,
                        least: int = 3) -> DataFrame:
    """Terms whose share of a product's one- and two-star reviews of the last ``days`` days is at
    least twice what it was before."""
    day = F.col("review_date")
    negative = (_current(spark, folder).filter(F.col("rating").isin(1, 2) & F.col("sku").isNotNull()
                                               & F.col("comment").isNotNull() & (day <= F.lit(as_of)))
                .withColumn("recent", day > F.lit(as_of - dt.timedelta(days=days))))
    counts = [F.count_if("recent").alias("recent_reviews"), F.count_if(~F.col("recent")).alias("earlier_reviews")]
    terms = review_terms(negative, ["review_id", "sku", "recent"], tables.read_stop_terms(spark, folder)) \
        .groupBy("sku", "term").agg(*counts).filter(F.col("recent_reviews") >= least)
    totals = negative.groupBy("sku").agg(F.count_if("recent").alias("all_recent"), F.count_if(~F.col("recent")).alias("all_earlier"))
    # Shares are compared as products of whole numbers, so rounding decides nothing.
    risen = F.col("recent_reviews") * F.greatest("all_earlier", F.lit(1)) >= 2 * F.col("earlier_reviews") * F.col("all_recent")
    return terms.join(totals, "sku").filter(risen).select(
        "sku", "term", "recent_reviews", "earlier_reviews", (F.col("recent_reviews") / F.col("all_recent")).alias("recent_share"),
        F.when(F.col("all_earlier") > 0, F.col("earlier_reviews") / F.col("all_earlier")).otherwise(0.0).alias("earlier_share"))
