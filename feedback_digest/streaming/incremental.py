"""Incremental processing of an arriving feed with Structured Streaming.

What must be remembered about every key (which reviews were seen, which version is current) lies in
Spark's state store: a batch looks up its own keys there and nothing else. Each micro-batch is then
handled with ``foreachBatch``. A handler writes what the batch adds to tables partitioned by
``batch_id``, replacing only that batch's partition, or changes the blocks of a table that it touches,
under the batch's number. A batch replayed after a failure gets the same rows and overwrites its own
earlier attempt, so a restart neither loses nor double-counts rows, and the work of a batch does not
grow with the number of batches before it.

Results are read from those tables with ordinary batch queries once the stream has caught up.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``folder/name.parquet`` as a stream: a directory of files, or a single file."""
    path = os.path.join(folder, f"{name}.parquet")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``, replacing an earlier attempt of that batch."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of all batches written to ``path`` (or of batches before ``before``), with
    ``batch_id``; an empty table when nothing has been written yet."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col(BATCH) < F.lit(before))
    return df


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What one batch wrote to ``path``; no rows if it wrote nothing."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(path, f"{BATCH}={batch_id}"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps its keys on disk, so that memory does not bound how many there are.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_keys(stream: DataFrame, key: str, first: Column) -> DataFrame:
    """For each batch the keys that no earlier batch had, each with the least ``first`` of its rows.

    All rows of a batch see the same time. A key is new if it was first seen at the time at which it was
    last seen; the time is stored with the batch, so a replay decides alike."""
    return stream.select(key, first.alias("first"), F.current_timestamp().alias("_seen")).groupBy(key).agg(
        F.min("first").alias("first"), F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))


def only_new(batch: DataFrame) -> DataFrame:
    return batch.filter("_first_seen = _last_seen").select("first.*")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, name: str, mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop. A later call with the same
    ``checkpoint`` resumes after the last committed batch."""
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):  # Spark's default
        spark.conf.set(STATE_STORE, ROCKSDB)
    query = (stream.writeStream.queryName(name).foreachBatch(handler).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")
