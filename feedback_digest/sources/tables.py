"""Readers of the service's tables.

Each reader takes the folder that holds the tables (or a full path) and checks the declared schema,
so a feed whose layout drifted fails at plan time instead of producing wrong summaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedback_digest import schemas, session


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if schema is not None:
        df = schemas.require(df, schema, name)
    return df


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews", schemas.REVIEWS)


def read_product_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_list", schemas.PRODUCT_LIST)


def read_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies", schemas.MODEL_REPLIES)


def read_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summary_history", schemas.SUMMARIES)


def read_stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_terms", schemas.STOP_TERMS)


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, which must not exist yet, and return the table
    as read back. ``sort_within`` orders rows inside each file without another shuffle, so a table
    whose rows already arrive partitioned by a key is written clustered on it."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    with session.shuffles_removed(df.sparkSession):
        out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table under the checkpoint folder, for jobs that read it several times."""
    return write_table(df, session.new_work_dir(df.sparkSession, label))
