"""The stored table of reviews: every version, with the period in which it was the current one.

Working out current versions from the raw feed shuffles all of it by review id. The store does so once,
when rows arrive: jobs read current reviews, or those of any past moment, with a filter and no shuffle.

Reviews lie in blocks of consecutive ids. Ids follow arrival, so a delivery touches the newest blocks
and those of older reviews that it edits; only these are read and written again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedback_digest import schemas
from feedback_digest.functions.time import utc_timestamp_literal
from feedback_digest.operators import reviews
from feedback_digest.sources import blocks, tables

#: Review ids in a block; a block is worked on by one task.
BLOCK_IDS = 1 << 20

#: Name of the store in a folder of tables.
NAME = "review_store"

VERSIONS = T.StructType([*schemas.REVIEWS.fields, T.StructField("valid_to", T.TimestampType()),
                         T.StructField("version", T.LongType()), T.StructField("versions", T.LongType())])


def with_periods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows with ``valid_to``, when the next version of the review arrived (null for the
    current one), ``version``, counted by arrival, and ``versions``, the review's distinct rows.

    Of versions that arrived at one moment, all but the preferred one have a period without length.
    """
    review = Window.partitionBy(*keys)
    return rows.distinct().withColumns({
        "valid_to": F.lag("ingested_at").over(review.orderBy(*reviews.version_order())),
        "version": F.dense_rank().over(review.orderBy("ingested_at")).cast("long"),
        "versions": F.count("*").over(review)})


class ReviewStore:
    def __init__(self, spark: SparkSession, path: str, block_ids: int = BLOCK_IDS):
        self.block_ids = block_ids
        self._table = blocks.BlockTable(spark, path, VERSIONS)

    def exists(self) -> bool:
        return self._table.latest() is not None

    def rows(self, in_blocks: set[int] | None = None) -> DataFrame:
        """All versions, or those of some blocks."""
        return self._table.read(in_blocks)

    def merge(self, delivery: DataFrame) -> set[int]:
        """Add the rows of a delivery; returns the blocks that it touched. Adding rows again changes
        nothing."""
        block = F.floor(F.col("review_id") / self.block_ids)
        rows = delivery.select(*reviews.REVIEW_COLUMNS)
        touched = {r.block for r in rows.select(block.alias("block")).distinct().collect()}
        # One shuffle, by block: what follows groups rows within blocks.
        together = rows.unionByName(self.rows(touched).select(*reviews.REVIEW_COLUMNS)) \
            .withColumn("block", block).repartition("block")
        self._table.replace(with_periods(together, ["block", "review_id"]), touched)
        return touched

    def current(self, in_blocks: set[int] | None = None) -> DataFrame:
        """The current version of every review, with ``versions``."""
        return self.rows(in_blocks).filter("valid_to IS NULL").select(*reviews.REVIEW_COLUMNS, "versions")

    def as_of(self, moment: dt.datetime) -> DataFrame:
        """The versions that were current at a moment."""
        at = utc_timestamp_literal(moment)
        return self.rows().filter((F.col("ingested_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
            .select(*reviews.REVIEW_COLUMNS)


def in_folder(spark: SparkSession, folder: str) -> ReviewStore:
    """The store beside the tables in ``folder``, which may not exist yet."""
    return ReviewStore(spark, os.path.join(folder, NAME))


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every review with its period: from the store in ``folder``, if it has one, else
    worked out from the feed."""
    store = in_folder(spark, folder)
    if store.exists():
        return store.rows()
    # One shuffle: equal rows have equal ids, so they are found where versions are put in order.
    feed = tables.read_reviews(spark, folder).select(*reviews.REVIEW_COLUMNS).repartition("review_id")
    return with_periods(feed, ["review_id"])


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every review: from the store in ``folder``, if it has one, else worked
    out from the feed."""
    store = in_folder(spark, folder)
    if store.exists():
        return store.current().drop("versions")
    return reviews.current_reviews(tables.read_reviews(spark, folder))
