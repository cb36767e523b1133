"""What the reviews say about a summary or a product at some moment, from counts by day.

These operators never rank single reviews: a sample's size, mean and dates follow from how many
reviews each product has by rating and day, so a product with most of all reviews is a few thousand
rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.operators.sampling import quota


#: Tasks that share the reviews of a product while they are counted.
PARTS = 16


def samples_as_of(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """Size, mean rating and oldest and newest date of each product's proportional sample at given
    moments: one row for each (sku, moment) with a sample.

    ``versions`` holds reviews with the period in which each version was current (``ingested_at``,
    ``valid_to``); ``moments`` holds (sku, moment). A product's reviews are counted in ``PARTS`` parts, as one
    product may hold a large share of all reviews; only counts by day are brought together.
    """
    asked = moments.groupBy("sku").agg(F.collect_set("moment").alias("moments")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("review_id"), F.lit(PARTS)).cast("int")
    known = versions.filter("rating IS NOT NULL AND comment IS NOT NULL").withColumn("part", part) \
        .join(asked, ["sku", "part"]).withColumn(
        "moment", F.explode(F.filter("moments", lambda at: (F.col("ingested_at") <= at)
                                     & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))))
    days = known.groupBy("sku", "moment", "rating", "review_date").agg(F.count("*").alias("n"))
    stratum = Window.partitionBy("sku", "moment", "rating")
    newer = F.coalesce(F.sum("n").over(stratum.orderBy(F.col("review_date").desc_nulls_last())
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = days.withColumn("taken", F.least("n", quota(F.sum("n").over(stratum)) - newer)).filter("taken > 0")
    return taken.groupBy("sku", "moment").agg(
        F.sum("taken").alias("reviews"), (F.sum(F.col("rating") * F.col("taken")) / F.sum("taken")).alias("avg_rating"),
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"))


def change_points(rated: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per product, the date whose split of its ratings into earlier and later ones explains most of
    their spread; of dates that tie within ``tolerance``, the earliest. Products whose mean never
    changes have none."""
    exact = "decimal(19,0)"
    days = rated.groupBy("sku", "review_date").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    product = Window.partitionBy("sku")
    earlier = product.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "sku", "review_date", F.sum("n").over(earlier).alias("before"), F.sum("stars").over(earlier).alias("stars_before"),
        F.sum("n").over(product).alias("n"), F.sum("stars").over(product).alias("stars")).filter("before IS NOT NULL") \
        .withColumns({"since": F.col("n") - F.col("before"), "stars_since": F.col("stars") - F.col("stars_before")})
    # Both means on one denominator: equal means give exactly 0.
    apart = (F.col("stars_before").cast(exact) * F.col("since").cast(exact)
             - F.col("stars_since").cast(exact) * F.col("before").cast(exact)).cast("double")
    strength = apart * apart / (F.col("before").cast("double") * F.col("since") * F.col("n"))
    return (splits.withColumn("strength", strength).withColumn("greatest", F.max("strength").over(product))
            .filter((F.col("greatest") > 0) & (F.col("strength") >= F.col("greatest") * (1 - tolerance)))
            .groupBy("sku").agg(F.min_by(F.struct(
                F.col("review_date").alias("change_date"), F.col("before").alias("reviews_before"),
                F.col("since").alias("reviews_since"), (F.col("stars_before") / F.col("before")).alias("avg_before"),
                (F.col("stars_since") / F.col("since")).alias("avg_since")), "review_date").alias("split"))
            .select("sku", "split.*"))
