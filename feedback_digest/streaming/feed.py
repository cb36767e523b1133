"""Streaming jobs over the review feed and the model-call log.

The feed is read in ``ingested_at`` order (files in arrival order, ``maxFilesPerTrigger`` per
batch). A review counts at its *first arrival*: the earliest ``ingested_at`` of its id, ties to the
lower rating, then the smaller comment, NULL first. Later versions and repeated deliveries are
ignored, except by the digest refresh, which always uses the current version.

Each job keeps its checkpoints and tables under one work folder (see
:mod:`feedback_digest.streaming.incremental`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedback_digest import schemas
from feedback_digest.functions.time import session_time_zone, utc_date
from feedback_digest.operators import digests as digest_ops
from feedback_digest.operators import replies, reviews, sampling
from feedback_digest.sources.blocks import BlockTable
from feedback_digest.streaming.incremental import (
    BATCH, new_keys, only_new, read_batch, read_batches, run_to_end, stream_table, write_batch,
)

SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_DAYS = 3
ALERT_AT = 3
LOW = (1, 2)

#: Products are spread over so many blocks; a batch works on those of the products it touches.
PRODUCT_BLOCKS = 256

#: Compared in this order, nulls smallest, the least version of a review arrived first and the
#: greatest is the current one.
VERSION = ["ingested_at", "rating", "comment", "sku", "user_id", "review_date", "review_id"]


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _review_stream(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    return stream_table(spark, folder, "reviews", schemas.REVIEWS, files_per_batch)


def _on_first_arrivals(spark: SparkSession, folder: str, work: str, name: str, files_per_batch: int | None,
                       handler: Callable[[DataFrame, int], None]) -> None:
    """Give ``handler`` each batch's reviews that no earlier batch had, one row for each id."""
    arrivals = new_keys(_review_stream(spark, folder, files_per_batch), "review_id", F.struct(*VERSION))
    run_to_end(arrivals, lambda batch, batch_id: handler(only_new(batch), batch_id), os.path.join(work, "checkpoint"),
               name, "update")


def dedupe_reviews(spark: SparkSession, folder: str, work: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Each review once, as its first-arrival row, appended to a table batch by batch."""
    first = os.path.join(work, "first_arrivals")
    _on_first_arrivals(spark, folder, work, "dedupe_reviews", files_per_batch,
                       lambda new, batch_id: write_batch(new, first, batch_id))
    return read_batches(spark, first, schemas.REVIEWS).drop(BATCH)


DAILY = "review_date date, sku string, reviews long, low_reviews long"


def daily_counts(spark: SparkSession, folder: str, work: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Distinct reviews per review date, with distinct products and low ratings."""
    partial = os.path.join(work, "daily_partials")

    def handle(new: DataFrame, batch_id: int) -> None:
        write_batch(new.filter(F.col("review_date").isNotNull()).groupBy("review_date", "sku").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(F.when(F.col("rating").isin(*LOW), 1)).alias("low_reviews"),
        ), partial, batch_id)

    _on_first_arrivals(spark, folder, work, "daily_counts", files_per_batch, handle)
    parts = read_batches(spark, partial, _schema(DAILY))
    return parts.groupBy("review_date").agg(
        F.sum("reviews").cast("long").alias("reviews"),
        F.countDistinct("sku").alias("products"),
        F.sum("low_reviews").cast("long").alias("low_reviews"),
    )


HOURLY = "hour_start timestamp, rows long, new_reviews long, late_rows long"


def hourly_ingest(spark: SparkSession, folder: str, work: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Rows per UTC hour of arrival, first arrivals among them, and rows arriving late. Rows and first
    arrivals are counted by two streams, each with its own checkpoint."""
    rows, firsts = os.path.join(work, "row_partials"), os.path.join(work, "first_partials")
    hour = F.window("ingested_at", "1 hour").start.alias("hour_start")
    late = F.datediff(utc_date(F.col("ingested_at"), session_time_zone(spark)), F.col("review_date")) >= LATE_AFTER_DAYS
    none = F.lit(0).cast("long")
    run_to_end(_review_stream(spark, folder, files_per_batch), lambda batch, batch_id: write_batch(
        batch.groupBy(hour).agg(F.count(F.lit(1)).alias("rows"), none.alias("new_reviews"), F.count_if(late).alias("late_rows")),
        rows, batch_id), os.path.join(work, "rows_checkpoint"), "hourly_rows")
    _on_first_arrivals(spark, folder, work, "hourly_ingest", files_per_batch, lambda new, batch_id: write_batch(
        new.groupBy(hour).agg(none.alias("rows"), F.count(F.lit(1)).alias("new_reviews"), none.alias("late_rows")),
        firsts, batch_id))
    parts = read_batches(spark, rows, _schema(HOURLY)).unionByName(read_batches(spark, firsts, _schema(HOURLY)))
    return parts.groupBy("hour_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "new_reviews", "late_rows")]
    )


ALERTS = "sku string, review_date date, alert_at timestamp"
LOW_RATINGS = "sku string, review_date date, low_reviews long, earliest array<struct<at:timestamp,review_id:bigint>>"


def low_rating_alerts(spark: SparkSession, folder: str, work: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """One alert per (sku, review_date) once it holds ``ALERT_AT`` low first-arrival ratings.

    An alert is written to the table ``alerts`` by the batch in which the key crosses the threshold and
    never again; its time is the arrival of the threshold-crossing review. Each date is a block that
    keeps the number of low ratings of its products and the earliest of them, so a batch reads only
    the dates it has reviews for."""
    alerts = os.path.join(work, "alerts")
    counts = BlockTable(spark, os.path.join(work, "low_ratings"), _schema(LOW_RATINGS))
    key = ["sku", "review_date"]

    def handle(new: DataFrame, batch_id: int) -> None:
        low = new.filter(F.col("sku").isNotNull() & F.col("review_date").isNotNull() & F.col("rating").isin(*LOW))
        by_arrival = Window.partitionBy(*key).orderBy("ingested_at", "review_id")
        added = (low.withColumns({"place": F.row_number().over(by_arrival), "low_reviews": F.count("*").over(Window.partitionBy(*key))})
                 .filter(F.col("place") <= ALERT_AT).groupBy(*key, "low_reviews")
                 .agg(F.collect_list(F.struct(F.col("ingested_at").alias("at"), "review_id")).alias("earliest"))
                 .withColumn("before", F.lit(0).cast("long"))).persist()
        days = {r.day for r in added.select(F.unix_date("review_date").alias("day")).distinct().collect()}
        known = counts.read(days, before=batch_id)
        now = known.withColumn("before", F.col("low_reviews")).unionByName(added).groupBy(*key).agg(
            F.sum("low_reviews").alias("low_reviews"), F.sum("before").alias("before"),
            F.slice(F.array_sort(F.flatten(F.collect_list("earliest"))), 1, ALERT_AT).alias("earliest"))
        crossed = (F.col("low_reviews") >= ALERT_AT) & (F.col("before") < ALERT_AT)
        write_batch(now.filter(crossed).select(*key, F.col("earliest")[ALERT_AT - 1]["at"].alias("alert_at")), alerts, batch_id)
        counts.replace(now.withColumn("block", F.unix_date("review_date").cast("long")), days, batch_id)
        added.unpersist()

    _on_first_arrivals(spark, folder, work, "low_rating_alerts", files_per_batch, handle)
    return read_batches(spark, alerts, _schema(ALERTS)).drop(BATCH).join(counts.read(), key).select(
        "sku", "review_date", "low_reviews", "alert_at")


SESSIONS = "user_id long, session_start timestamp, session_end timestamp, reviews long, skus array<string>"


def sessions_of(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join parts of sessions: a gap above ``gap_seconds`` starts a new one."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.col("session_start").cast("double") - last_end.cast("double")
    starts = parts.withColumn("_new", F.when(last_end.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("reviews").alias("reviews"), F.array_distinct(F.flatten(F.collect_list("skus"))).alias("skus"),
    ).drop("_session")


def reviewer_sessions(spark: SparkSession, folder: str, work: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Bursts of first arrivals per reviewer.

    A session is over once the feed is more than the gap beyond its end. A batch therefore only needs
    the sessions that were open after the batch before it; it writes those that are over by now to one
    table and the open ones to another, with a row without user that marks the batch."""
    over, still_open = os.path.join(work, "sessions"), os.path.join(work, "open_sessions")
    schema = _schema(SESSIONS)

    def handle(new: DataFrame, batch_id: int) -> None:
        at = F.col("ingested_at")
        arrived = new.select("user_id", at.alias("session_start"), at.alias("session_end"), F.lit(1).cast("long").alias("reviews"),
                             F.array_compact(F.array("sku")).alias("skus")).persist()
        found = sessions_of(arrived.unionByName(read_batch(spark, still_open, schema, batch_id - 1))
                            .filter("user_id IS NOT NULL")).persist()
        latest = arrived.agg(F.max("session_end")).first()[0]
        is_over = F.lit(False) if latest is None else \
            F.lit(latest).cast("double") - F.col("session_end").cast("double") > SESSION_GAP_SECONDS
        mark = spark.createDataFrame([(None,) * len(schema)], schema)
        write_batch(found.filter(is_over), over, batch_id)
        write_batch(found.filter(~is_over).unionByName(mark), still_open, batch_id)
        found.unpersist()
        arrived.unpersist()

    _on_first_arrivals(spark, folder, work, "reviewer_sessions", files_per_batch, handle)
    last = read_batches(spark, still_open, schema).agg(F.max(BATCH)).first()[0]
    found = read_batches(spark, over, schema).drop(BATCH)
    if last is not None:
        found = found.unionByName(read_batch(spark, still_open, schema, last).filter("user_id IS NOT NULL"))
    return found.select("user_id", "session_start", "session_end", "reviews", F.size("skus").cast("long").alias("products"))


SPEND = "run_id string, calls long, failed_calls long, cost double, last_requested_at timestamp"


def run_spend(spark: SparkSession, folder: str, work: str,
              files_per_batch: int | None = None) -> DataFrame:
    """Calls, failures, cost and latest call per run, each request id counted once."""
    partial = os.path.join(work, "spend_partials")

    def handle(new: DataFrame, batch_id: int) -> None:
        priced = replies.with_token_cost(replies.parse_replies(new))
        write_batch(priced.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed_calls"),
            F.sum("cost").alias("cost"),
            F.max("requested_at").alias("last_requested_at"),
        ), partial, batch_id)

    stream = stream_table(spark, folder, "model_replies", schemas.MODEL_REPLIES, files_per_batch)
    run_to_end(stream.dropDuplicates(["request_id"]), handle, os.path.join(work, "checkpoint"), "run_spend")
    return read_batches(spark, partial, _schema(SPEND)).groupBy("run_id").agg(
        F.sum("calls").cast("long").alias("calls"),
        F.sum("failed_calls").cast("long").alias("failed_calls"),
        F.sum("cost").alias("cost"),
        F.max("last_requested_at").alias("last_requested_at"),
    )


def digest_refresh(spark: SparkSession, folder: str, work: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Digests kept current as reviews arrive.

    The state store holds each review's current version and the products that its versions named, so a
    batch knows which products it touches. Current reviews and digests lie in blocks of products: a
    batch replaces its reviews in the touched blocks and recomputes the digests of the touched products
    there. A product whose sample falls below the minimum loses its row."""
    current = BlockTable(spark, os.path.join(work, "reviews"), schemas.REVIEWS)
    kept = BlockTable(spark, os.path.join(work, "digests"), schemas.DIGESTS)
    block = F.pmod(F.xxhash64("sku"), F.lit(PRODUCT_BLOCKS)).alias("block")

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        touched = changed.select(F.explode("skus").alias("sku")).distinct().persist()
        blocks = {r.block for r in touched.select(block).distinct().collect()}
        rows = current.read(blocks, before=batch_id).join(changed.select("review_id"), "review_id", "left_anti") \
            .unionByName(changed.select("current.*").filter("sku IS NOT NULL"))
        # A block with a busy product is split over several tasks and files.
        current.replace(rows.withColumn("block", block).hint("rebalance", "block"), blocks, batch_id)
        eligible = reviews.commented(current.read(blocks, before=batch_id + 1)).join(touched, "sku", "left_semi")
        fresh = digest_ops.digests_from_sample(sampling.proportional_sample(eligible))
        others = kept.read(blocks, before=batch_id).join(touched, "sku", "left_anti")
        kept.replace(others.unionByName(fresh).withColumn("block", block), blocks, batch_id)
        touched.unpersist()
        changed.unpersist()

    versions = _review_stream(spark, folder, files_per_batch).groupBy("review_id").agg(
        F.max(F.struct(*VERSION)).alias("current"), F.collect_set("sku").alias("skus"))
    run_to_end(versions, handle, os.path.join(work, "checkpoint"), "digest_refresh", "update")
    return kept.read()
