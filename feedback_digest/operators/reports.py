"""Catalogue reports over the review feed: volumes, data quality, rating trends and profiles.

All of them start from current reviews (one row per review id) unless they describe the feed's
deliveries themselves. Each is one or two aggregations; none sorts a whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.functions.ranking import global_rank
from feedback_digest.functions.text import UNICODE_SPACE_CLASS, is_blank, strip_space
from feedback_digest.functions.time import utc_date
from feedback_digest.operators.reviews import (
    REVIEW_COLUMNS, brand, commented_by_product, rated, valid_rating, with_sku,
)

TEXT_BUDGET = 2000
LATE_AFTER_DAYS = 3


def _share(part: Column, whole: Column) -> Column:
    return part.cast("double") / whole.cast("double")


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def ratings_1_to_5_mean() -> Column:
    return F.avg(F.when(valid_rating(), F.col("rating")).cast("double"))


def product_volumes(current: DataFrame) -> DataFrame:
    """Commented reviews per product and the mean of their valid ratings."""
    return commented_by_product(current).groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"), ratings_1_to_5_mean().alias("avg_rating")
    )


def top_products_by_volume(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the most commented reviews; ties go to the smaller code.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps its own ``k`` best."""
    top = product_volumes(current).orderBy(F.desc("reviews"), F.asc("sku")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("sku")))
    return top.select(rank.cast("long").alias("rank"), "sku", "reviews", "avg_rating")


def hot_product_share(reviews: DataFrame) -> DataFrame:
    """The product with the most rows as stored, its rows, all rows, its share and product count."""
    per_sku = reviews.groupBy("sku").agg(F.count(F.lit(1)).alias("rows"))
    known = F.col("sku").isNotNull()
    pick = F.struct((-F.col("rows")).alias("neg_rows"), F.col("sku"))
    agg = per_sku.agg(
        F.min_by(F.when(known, F.col("sku")), F.when(known, pick)).alias("sku"),
        F.max(F.when(known, F.col("rows"))).alias("rows"),
        F.sum("rows").cast("long").alias("total"),
        F.count("sku").cast("long").alias("products"),
    )
    return agg.select(
        "sku", "rows", "total", _share(F.col("rows"), F.col("total")).alias("share"), "products"
    )


def product_volume_pareto(current: DataFrame) -> DataFrame:
    """Every product's rank by commented reviews and the cumulative share up to it."""
    volumes = commented_by_product(current).groupBy("sku").agg(F.count(F.lit(1)).alias("reviews"))
    ranked = global_rank(volumes, [F.desc("reviews"), F.asc("sku")], "rank",
                         running_sum_of="reviews", running_col="cumulative")
    all_reviews = volumes.select(F.sum("reviews")).scalar()
    return ranked.select(
        "sku", "reviews", "rank",
        _share(F.col("cumulative"), all_reviews).alias("cumulative_share"),
        (_share(F.col("cumulative") - F.col("reviews"), all_reviews) < 0.8).alias("in_top_80"),
    )


def white_space_words(text: Column) -> Column:
    """Number of non-empty pieces between runs of Unicode white space."""
    return F.size(F.filter(F.split(text, f"{UNICODE_SPACE_CLASS}+"), lambda w: w != ""))


def comment_length_stats(current: DataFrame, budget: int = TEXT_BUDGET) -> DataFrame:
    length = F.length("comment")
    return commented_by_product(current).groupBy("sku").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(length.cast("double")).alias("avg_length"),
        F.max(length).cast("long").alias("max_length"),
        count_if(length > budget).alias("over_budget"),
        F.avg(white_space_words(F.col("comment")).cast("double")).alias("words_avg"),
    )


def empty_comment_report(current: DataFrame, max_short_words: int = 3) -> DataFrame:
    c = F.col("comment")
    null_c = c.isNull()
    empty_c = c == ""
    blank_c = (c != "") & is_blank(c)
    words = white_space_words(strip_space(c))
    short_c = ~is_blank(c) & (words >= 1) & (words <= max_short_words)
    useless = null_c | empty_c | blank_c | short_c
    return with_sku(current).groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        count_if(null_c).alias("null_comment"),
        count_if(empty_c).alias("empty_comment"),
        count_if(blank_c).alias("blank_comment"),
        count_if(short_c).alias("short_comment"),
        _share(count_if(~F.coalesce(useless, F.lit(False))), F.count(F.lit(1)))
        .alias("useful_share"),
    )


def arrival_lag_profile(reviews: DataFrame, session_tz: str,
                        late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows per lag in days between writing and ingest, over distinct delivered rows."""
    lag = F.datediff(utc_date(F.col("ingested_at"), session_tz), F.col("review_date"))
    per_lag = (
        reviews.select(*REVIEW_COLUMNS).distinct()
        .filter(F.col("review_date").isNotNull())
        .groupBy(lag.cast("long").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One row per distinct lag: a few hundred rows whatever the table size.
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return per_lag.select(
        "lag_days", "rows", (F.col("lag_days") >= late_after).alias("late"),
        _share(F.sum("rows").over(upto), F.sum("rows").over(everything)).alias("cumulative_share"),
    )


def reviewer_activity(current: DataFrame) -> DataFrame:
    return current.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("sku").alias("products"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        ratings_1_to_5_mean().alias("avg_rating"),
        _share(count_if(F.col("rating") == 5), F.count(F.lit(1))).alias("five_star_share"),
    )


def review_quality_report(current: DataFrame, session_tz: str) -> DataFrame:
    r = F.col("rating")
    c = F.col("comment")
    d = F.col("review_date")
    return current.groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        count_if(r.isNull()).alias("null_rating"),
        count_if(r.isNotNull() & ~valid_rating(r)).alias("bad_rating"),
        count_if(c.isNull()).alias("null_comment"),
        count_if(c.isNotNull() & is_blank(c)).alias("blank_comment"),
        count_if(d.isNull()).alias("null_date"),
        count_if(d > utc_date(F.col("ingested_at"), session_tz)).alias("future_date"),
        count_if(F.col("user_id").isNull()).alias("null_user"),
    )


def duplicate_review_report(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, told apart into exact repeats and real edits.

    Rows are first collapsed to distinct rows with their multiplicity (a map-side combine), so the
    per-id step sees at most one row per version."""
    distinct_rows = reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))

    def changed(column: str) -> Column:
        with_null = F.countDistinct(column) + F.max(F.col(column).isNull().cast("int"))
        return with_null > 1

    return (
        distinct_rows.groupBy("review_id").agg(
            F.sum("_copies").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            changed("rating").alias("rating_changed"),
            changed("comment").alias("text_changed"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("row_count") > 1)
        .select("review_id", "row_count", "versions",
                (F.col("row_count") - F.col("versions")).alias("exact_repeats"),
                "rating_changed", "text_changed", "first_ingested_at", "last_ingested_at")
    )


def daily_rating_trend(current: DataFrame) -> DataFrame:
    return rated(current).groupBy("review_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        _share(count_if(F.col("rating") <= 2), F.count(F.lit(1))).alias("low_share"),
        F.countDistinct("sku").alias("products"),
    )


def rolling_rating(current: DataFrame, days: int = 30) -> DataFrame:
    """Per product and review date, count and mean of its ratings over the ``days`` days ending on
    that date. Days are summed first, so the window runs over at most one row per date."""
    daily = rated(current).groupBy("sku", "review_date").agg(
        F.count(F.lit(1)).alias("day_reviews"), F.sum("rating").alias("day_sum")
    )
    day_no = F.datediff(F.col("review_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("sku").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "sku", "review_date", "day_reviews",
        F.sum("day_reviews").over(w).cast("long").alias("window_reviews"),
        (F.sum("day_sum").over(w) / F.sum("day_reviews").over(w)).alias("window_avg"),
    )


def monthly_rating_cube(current: DataFrame) -> DataFrame:
    base = rated(current).select(
        brand().alias("brand"), F.trunc("review_date", "month").alias("month"), "rating"
    )
    return base.cube("brand", "month", "rating").agg(
        F.grouping("brand").cast("boolean").alias("brand_all"),
        F.grouping("month").cast("boolean").alias("month_all"),
        F.grouping("rating").cast("boolean").alias("rating_all"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    ).select("brand", "month", "rating", "brand_all", "month_all", "rating_all", "reviews",
             "avg_rating")


def rating_pivot_by_month(current: DataFrame) -> DataFrame:
    base = rated(current).select(F.trunc("review_date", "month").alias("month"), "rating")
    pivoted = base.groupBy("month").pivot("rating", [1, 2, 3, 4, 5]).agg(F.count(F.lit(1)))
    stars = [F.coalesce(F.col(str(k)), F.lit(0)).cast("long").alias(f"stars_{k}") for k in range(1, 6)]
    out = pivoted.select("month", *stars)
    total = sum((F.col(f"stars_{k}") for k in range(1, 6)), F.lit(0))
    weighted = sum((F.col(f"stars_{k}") * k for k in range(1, 6)), F.lit(0))
    return out.select(
        "month", *[f"stars_{k}" for k in range(1, 6)], total.cast("long").alias("total"),
        (weighted.cast("double") / total.cast("double")).alias("avg_rating"),
    )


def brand_rating_rollup(current: DataFrame) -> DataFrame:
    base = rated(current).select(brand().alias("brand"), "sku", "rating")
    rolled = base.rollup("brand", "sku").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.countDistinct("sku").alias("products"),
    )
    level = (F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "brand")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "brand", "sku", "reviews", "avg_rating", "products")


def rating_percentiles(current: DataFrame) -> DataFrame:
    """Exact percentiles of a 1-5 rating from its five counts: the smallest r whose cumulative
    count reaches the target share, compared in integers."""
    counts = rated(current).groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[count_if(F.col("rating") == k).alias(f"c{k}") for k in range(1, 6)],
    )
    cum = [sum((F.col(f"c{j}") for j in range(1, k + 1)), F.lit(0)) for k in range(1, 6)]

    def smallest(num: int, den: int) -> Column:
        reached = [c * den >= F.col("reviews") * num for c in cum]
        chain = F.when(reached[0], F.lit(1))
        for k in range(2, 6):
            chain = chain.when(reached[k - 1], F.lit(k))
        return chain.cast("long")

    return counts.select(
        "sku", "reviews", smallest(1, 4).alias("p25"), smallest(1, 2).alias("median"),
        smallest(3, 4).alias("p75"), _share(F.col("c5"), F.col("reviews")).alias("share_5"),
        _share(F.col("c1") + F.col("c2"), F.col("reviews")).alias("share_low"),
    )


def low_rating_spikes(current: DataFrame, weeks_back: int = 8, min_low: int = 5,
                      factor: float = 3.0) -> DataFrame:
    """Weeks with at least ``min_low`` one- and two-star reviews and at least ``factor`` times the
    mean of the ``weeks_back`` preceding weeks (missing weeks count as zero)."""
    base = current.filter(F.col("sku").isNotNull() & F.col("review_date").isNotNull())
    weekly = base.groupBy("sku", F.date_trunc("week", "review_date").cast("date").alias("week")).agg(
        count_if(F.col("rating").isin(1, 2)).alias("low")
    )
    week_no = F.floor(F.datediff(F.col("week"), F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("sku").orderBy(week_no).rangeBetween(-weeks_back, -1)
    with_base = weekly.withColumn(
        "baseline", F.coalesce(F.sum("low").over(w), F.lit(0)).cast("double") / weeks_back
    )
    return with_base.filter(
        (F.col("low") >= min_low) & (F.col("low") >= F.col("baseline") * factor)
    ).select("sku", "week", "low", "baseline")


def approx_distinct_reviewers(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per product, next to the exact review count. ``rsd`` is the
    relative standard deviation of the estimate.

    Most products have few reviewers. A sketch starts as a short list of hashes and takes its full size only
    for products with many, where a fixed buffer would take it for each product of a task."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return with_sku(current).groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).cast("double").alias("reviewers"),
    )


def approx_comment_length_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate length percentiles per product from a mergeable quantile sketch."""
    q = F.percentile_approx(F.length("comment"), [0.5, 0.9, 0.99], accuracy)
    agg = commented_by_product(current).groupBy("sku").agg(
        F.count(F.lit(1)).alias("comments"), q.alias("_q")
    )
    return agg.select(
        "sku", "comments", *[F.col("_q")[i].cast("long").alias(n)
                             for i, n in enumerate(["p50", "p90", "p99"])]
    )


def bernoulli_sample(current: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each review kept independently with probability ``fraction``.

    The draw is a hash of the review id and the seed, so it does not depend on partitioning or row
    order, and the same seed always keeps the same reviews."""
    # The top 53 bits of the 64-bit hash, scaled to a uniform draw in [0, 1).
    unit = F.shiftrightunsigned(F.xxhash64(F.col("review_id"), F.lit(seed)), 11).cast(
        "double") / F.lit(float(2 ** 53))
    return current.filter(unit < fraction).select(*REVIEW_COLUMNS)
