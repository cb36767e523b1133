"""Tables in blocks, of which a change writes only those that it touches.

Each change writes its blocks into new folders and then lists them in ``changes``; only that makes it
count. A change that was cut off leaves no trace, and readers that started before one keep the files
they began with. Replaced files stay until the table's owner removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGES = "number long, block long, name string"


class BlockTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.schema = spark, schema
        self._changes, self._data = os.path.join(path, "changes"), os.path.join(path, "data")

    def latest(self, before: int | None = None) -> dict[int, tuple[int, str]] | None:
        """For each block the number and name of the last change to it (of those numbered below
        ``before``); None if the table does not exist."""
        try:
            changes = self.spark.read.schema(CHANGES).parquet(self._changes)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before is not None:
            changes = changes.filter(F.col("number") < before)
        last = changes.groupBy("block").agg(F.max(F.struct("number", "name")).alias("last"))
        return {r.block: tuple(r["last"]) for r in last.collect()}  # one row for each block

    def read(self, blocks: Collection[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some blocks."""
        live = [(block, name) for block, (_, name) in sorted((self.latest(before) or {}).items())
                if blocks is None or block in blocks]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        folders = [os.path.join(self._data, f"name={name}") for name in sorted({name for _, name in live})]
        layout = T.StructType([*self.schema.fields, T.StructField("name", T.StringType()), T.StructField("block", T.LongType())])
        # Both columns name folders, so only the files of these blocks are read.
        return (self.spark.read.schema(layout).option("basePath", self._data).parquet(*folders)
                .filter(F.concat_ws("/", "name", "block").isin([f"{name}/{block}" for block, name in live]))
                .select(self.schema.fieldNames()))

    def replace(self, rows: DataFrame, blocks: Collection[int], number: int | None = None) -> None:
        """Put ``rows``, with their ``block``, in place of all that these blocks held. Changes are
        numbered one by one unless ``number`` is given."""
        if number is None:
            number = 1 + max((n for n, _ in (self.latest() or {}).values()), default=0)
        name = uuid.uuid4().hex
        rows.select(*self.schema.fieldNames(), "block").write.partitionBy("block").parquet(
            os.path.join(self._data, f"name={name}"))
        self.spark.createDataFrame([(number, block, name) for block in sorted(blocks)], CHANGES).coalesce(1) \
            .write.mode("append").parquet(self._changes)
