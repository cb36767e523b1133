"""Streaming jobs run to the end of the currently available feed, each in a fresh work folder.

Callers that keep a job running across days pass the same ``work`` folder to the functions of
:mod:`feedback_digest.streaming.feed`; the checkpoint there makes each call resume where the last
one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedback_digest import session
from feedback_digest.streaming import feed


def stream_dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedupe_reviews(spark, folder, session.new_work_dir(spark, "stream-dedupe"))


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.daily_counts(spark, folder, session.new_work_dir(spark, "stream-daily"))


def stream_hourly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return feed.hourly_ingest(spark, folder, session.new_work_dir(spark, "stream-hourly"))


def stream_low_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.low_rating_alerts(spark, folder, session.new_work_dir(spark, "stream-alerts"))


def stream_reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.reviewer_sessions(spark, folder, session.new_work_dir(spark, "stream-sessions"))


def stream_run_spend(spark: SparkSession, folder: str) -> DataFrame:
    return feed.run_spend(spark, folder, session.new_work_dir(spark, "stream-spend"))


def stream_digest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return feed.digest_refresh(spark, folder, session.new_work_dir(spark, "stream-digests"))
