"""Digests: one row per product with its sampled comments joined and the sample's statistics.

Every statistic is of the sample, never of all reviews; products with fewer than ``minimum``
sampled reviews get no digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.settings import DEFAULTS

# Order of comments inside a digest: newest first across ratings.
DIGEST_ORDER_SQL = "review_date DESC NULLS LAST, review_id"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def joined_comments(separator: str = DEFAULTS.comment_separator) -> Column:
    return F.expr(
        f"listagg(comment, {_sql_string(separator)}) WITHIN GROUP (ORDER BY {DIGEST_ORDER_SQL})"
    )


def sample_stats() -> list[Column]:
    return [
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.min("review_date").alias("period_start"),
        F.max("review_date").alias("period_end"),
    ]


def digests_from_sample(sample: DataFrame, minimum: int = DEFAULTS.minimum_sample,
                        separator: str = DEFAULTS.comment_separator, keys: tuple[str, ...] = ("sku",)) -> DataFrame:
    """Join each product's sampled comments and compute its statistics. Other ``keys`` than the product
    tell several samples apart.

    Comments are joined day by day, then the days. A product may hold a large share of all reviews; what
    is sorted at once is then one day's comments or the product's days, never all of its comments."""
    days = sample.groupBy(*keys, "review_date").agg(
        F.expr(f"listagg(comment, {_sql_string(separator)}) WITHIN GROUP (ORDER BY review_id)").alias("_comments"),
        F.sum(F.col("rating").cast("double")).alias("_ratings"), F.count(F.lit(1)).alias("_reviews"))
    return (
        days.groupBy(*keys)
        .agg(
            F.expr(f"listagg(_comments, {_sql_string(separator)}) WITHIN GROUP (ORDER BY review_date DESC NULLS LAST)")
            .alias("all_comments"),
            (F.sum("_ratings") / F.sum("_reviews")).alias("avg_rating"),
            F.sum("_reviews").alias("total_reviews"),
            F.min("review_date").alias("period_start"),
            F.max("review_date").alias("period_end"),
        )
        .filter(F.col("total_reviews") >= minimum)
        .select(*keys, "all_comments", "avg_rating", "total_reviews", "period_start", "period_end")
    )


def rows_for_budget(budget: int, separator: str) -> int | None:
    """How many leading comments always cover the first ``budget`` characters of a digest.

    Joined text of ``m`` comments is at least ``(m - 1) * len(separator)`` long, so ``m`` rows with
    ``(m - 1) * len(separator) > budget`` already fill the budget. Without a separator there is no
    such bound.
    """
    if not separator:
        return None
    return budget // len(separator) + 2


def budget_digests(sample: DataFrame, minimum: int = DEFAULTS.minimum_sample,
                   separator: str = DEFAULTS.comment_separator,
                   budget: int = DEFAULTS.text_budget) -> DataFrame:
    """Digests whose ``all_comments`` holds only the leading comments that can reach the request
    budget, plus ``original_length``, the length of the full joined text.

    Cutting this text to ``budget`` gives exactly the cut of the full text, while a product with a
    huge sample never builds its whole text in one task: the per-product top-k is a window group
    limit, which Spark applies map-side before the shuffle.
    """
    stats = sample.groupBy("sku").agg(
        *sample_stats(),
        (F.sum(F.length("comment")) + F.lit(len(separator)) * (F.count(F.lit(1)) - 1))
        .cast("long").alias("original_length"),
    ).filter(F.col("total_reviews") >= minimum)
    k = rows_for_budget(budget, separator)
    head = sample
    if k is not None:
        w = Window.partitionBy("sku").orderBy(
            F.col("review_date").desc_nulls_last(), F.col("review_id")
        )
        head = sample.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= k)
    text = head.groupBy("sku").agg(joined_comments(separator).alias("all_comments"))
    return stats.join(text, "sku", "inner").select(
        "sku", "all_comments", "avg_rating", "total_reviews", "period_start", "period_end",
        "original_length",
    )


def with_minimum_support(digests: DataFrame, minimum: int = DEFAULTS.minimum_sample) -> DataFrame:
    return digests.filter(F.col("total_reviews") >= minimum)
