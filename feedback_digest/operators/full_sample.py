"""A product's whole sample in as many model requests as it takes, and one analysis from the replies.

Comments fill parts of at most ``budget`` characters in digest order: a comment joins the open part
if it fits, else it starts the next one. Where a comment goes thus depends on all before it, but only
through the open part's number and length. So a large product is cut into blocks of comments. For each
block but the last, every length with which a part may be open at its start is followed to its end.
Joined up, these tables tell how each block really starts, and the blocks fill their parts side by side.
Only comment lengths are sorted and followed; texts meet at the end, part by part.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.operators.summaries import label_set
from feedback_digest.schemas import ANALYSIS_FIELDS, SENTIMENT_KEYS
from feedback_digest.settings import DEFAULTS

#: Comments followed in one go.
BLOCK = 100_000


def _more_pieces(length, budget: int):
    """Pieces after the first one of a comment that is cut at every ``budget`` characters."""
    return np.maximum(length - 1, 0) // budget


def _placed(part, open_length, length: int, budget: int, gap: int):
    """The part of a comment's first piece, then the open part and its length after the comment. For
    one state or for an array of them."""
    more = _more_pieces(length, budget)
    first = min(length, budget)
    fits = open_length + gap + first <= budget
    part = part + 1 - fits
    open_length = (open_length + gap) * fits + first
    return part, part + more, open_length if not more else open_length * 0 + length - more * budget


def _in_digest_order(sample: DataFrame, block: int) -> DataFrame:
    """The sample with each comment's ``position`` in its product from 0, and its ``block``. No window
    holds more than a product's reviews of one day, or one row for each of its days."""
    day = F.coalesce(F.unix_date("review_date"), F.lit(-(1 << 31)).cast("int"))
    dated = sample.select("sku", "review_id", "rating", "comment", day.alias("day"))
    earlier = Window.partitionBy("sku").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("sku", "day").agg(F.count("*").alias("n")) \
        .select("sku", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("sku", "day").orderBy("review_id"))
    position = (F.col("before") + in_day - 1).cast("long")
    return dated.join(days, ["sku", "day"]).withColumn("position", position).select(
        "sku", "rating", "comment", "position", F.floor(F.col("position") / block).alias("block"))


def _followed(budget: int, gap: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each length of the open part at a block's start, from -gap for no part yet: the parts begun
    in the block and the open part's length at its end."""
    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        open_length = np.arange(-gap, budget + 1)
        part = np.zeros(len(open_length), np.int64)
        for length in rows.sort_values("position")["length"].tolist():
            _, part, open_length = _placed(part, open_length, length, budget, gap)
        return pd.DataFrame({"sku": rows["sku"].iloc[:1], "block": rows["block"].iloc[:1],
                             "begun": [part], "open_length": [open_length]})
    return follow


def _starts(gap: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """How each block but a product's first one starts, from the tables of those before it."""
    def join_up(rows: pd.DataFrame) -> pd.DataFrame:
        part, open_length, out = 1, -gap, []
        for row in rows.sort_values("block").itertuples():
            at = open_length + gap
            part, open_length = part + int(row.begun[at]), int(row.open_length[at])
            out.append((row.sku, row.block + 1, part, open_length))
        return pd.DataFrame(out, columns=["sku", "block", "part", "open_length"])
    return join_up


def _filled(budget: int, gap: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        part, open_length, first = int(rows["part"].iloc[0]), int(rows["open_length"].iloc[0]), []
        for length in rows["length"].tolist():
            own, part, open_length = _placed(part, open_length, length, budget, gap)
            first.append(own)
        return pd.DataFrame({"sku": rows["sku"], "position": rows["position"], "part": first})
    return fill


def text_parts(sample: DataFrame, work_dir: str, budget: int = DEFAULTS.text_budget,
               separator: str = DEFAULTS.comment_separator, minimum: int = DEFAULTS.minimum_sample,
               block: int = BLOCK) -> DataFrame:
    """(sku, part, parts, comments, text, avg_rating): the sampled comments of every product with at
    least ``minimum`` of them, none lost or shortened."""
    gap, spark = len(separator), sample.sparkSession
    path = os.path.join(work_dir, "ordered-sample")
    _in_digest_order(sample, block).write.parquet(path)
    ordered = spark.read.parquet(path)
    more = F.floor(F.greatest(F.length("comment") - 1, F.lit(0)) / budget).cast("int")
    products = ordered.groupBy("sku").agg(F.count("*").alias("n"), F.avg(F.col("rating").cast("double")).alias("avg_rating")) \
        .filter(F.col("n") >= minimum)
    lengths = ordered.join(products, "sku").select(
        "sku", "block", "position", F.length("comment").alias("length"), F.floor((F.col("n") - 1) / block).alias("last"))
    starts = (lengths.filter("block < last").groupBy("sku", "block")
              .applyInPandas(_followed(budget, gap), "sku string, block long, begun array<long>, open_length array<long>")
              .groupBy("sku").applyInPandas(_starts(gap), "sku string, block long, part long, open_length long"))
    places = (lengths.join(starts, ["sku", "block"], "left").fillna({"part": 1, "open_length": -gap})
              .groupBy("sku", "block").applyInPandas(_filled(budget, gap), "sku string, position long, part long"))
    places_path = os.path.join(work_dir, "places")
    places.write.parquet(places_path)
    places = spark.read.parquet(places_path)

    pieces = F.transform(F.sequence(F.lit(0), more), lambda k: F.substring("comment", k * budget + 1, F.lit(budget)))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "k", "piece"))),
                                      lambda x: x["piece"]), separator)
    parts = (ordered.join(places, ["sku", "position"]).select("sku", "position", "part", F.posexplode(pieces).alias("k", "piece"))
             .groupBy("sku", (F.col("part") + F.col("k")).alias("part"))
             .agg(F.count("*").alias("comments"), joined.alias("text")))
    sizes = ordered.join(places, ["sku", "position"]).groupBy("sku").agg(F.max(F.col("part") + more).alias("parts"))
    return parts.join(products.drop("n"), "sku").join(sizes, "sku").select(
        "sku", "part", "parts", "comments", "text", "avg_rating")


def _most_named(ok: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` labels that most replies of a product name, ties in order of the text."""
    named = ok.select("sku", F.explode(label_set(F.col(column))).alias("label")).groupBy("sku", "label").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("n"), "label"))
    return named.withColumn("rank", rank).filter(F.col("rank") <= k).groupBy("sku").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "label"))), lambda x: x["label"]).alias(f"merged_{column}"))


def merged_analyses(parsed: DataFrame, themes: int = 3, features: int = 3) -> DataFrame:
    """One analysis per product from the valid replies to its parts: the labels that most of them name,
    the sum of their star counts, and the texts of the reply that names most of these themes."""
    ok = parsed.filter("status = 'ok'").select("sku", *ANALYSIS_FIELDS)
    stars = F.from_json("sentiment_distribution", "map<string,string>")

    def total(key: str) -> Column:
        n = F.coalesce(F.try_element_at(stars, F.lit(key)).try_cast("double"), F.lit(0.0))
        return F.round(F.sum(F.when(F.abs(n) < float("inf"), n).otherwise(0.0))).alias(key)

    counts = ok.groupBy("sku").agg(F.to_json(F.struct(*[total(k) for k in SENTIMENT_KEYS])).alias("stars"))
    labels = _most_named(ok, "key_themes", themes).join(_most_named(ok, "standout_features", features), "sku", "full")
    none = F.array().cast("array<string>")
    common = F.size(F.array_intersect(label_set(F.col("key_themes")), F.coalesce("merged_key_themes", none)))
    texts = [c for c in ANALYSIS_FIELDS if c not in ("key_themes", "standout_features", "sentiment_distribution")]
    best = ok.join(labels, "sku", "left").groupBy("sku").agg(
        F.max(F.struct(common.alias("common"), *texts)).alias("best"),
        *[F.coalesce(F.first(f"merged_{c}"), none).alias(c) for c in ("key_themes", "standout_features")])
    return best.join(counts, "sku").select(
        "sku", *[F.col("best")[c].alias(c) for c in texts], "key_themes", "standout_features",
        F.col("stars").alias("sentiment_distribution")).select("sku", *ANALYSIS_FIELDS)
