"""Input tables and stored intermediate results of the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import session


#: Up to so many ids are sent to every executor; beyond, both sides are shuffled.
BROADCAST_IDS = 2_000_000


#: Most rows of an Arrow batch of texts.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold BATCH_ROWS rows at most, as texts are long: a Python worker then holds
    few of them at once. A lower setting of the session stays."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Later stages read the files, so neither they nor a lost executor repeat the work before.
    """
    small_batches(df.sparkSession)
    path = f"{session.checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(ids: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it is within BROADCAST_IDS."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without the rows whose doc_id is in ``ids``."""
    return documents.join(small(stored(ids.select("doc_id").distinct(), "ids")), "doc_id", "left_anti") \
        .select(documents.columns)
