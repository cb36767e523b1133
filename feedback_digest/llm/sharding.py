"""Shards of near-equal size through fixed virtual slots.

Every record is hashed into one of a fixed number of slots, far more than there are shards. Only
the slots' sizes decide where records go: a versioned table maps each slot to a shard, and
rebalancing writes a new version of that table which moves whole slots from overfull shards to the
emptiest ones. The driver handles the map alone, one row per slot however large the corpus is.

Rows with equal keys share a slot. A null key is a key like any other. An empty table gives a map
and no rows.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, size: str, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of every slot, from the columns ``virtual_slot`` and ``size``."""
    loads = np.zeros((2, slots), dtype=np.int64)
    for slot, total, rows in records.groupBy("virtual_slot").agg(F.sum(size), F.count("*")).collect():
        loads[:, slot] = total, rows
    return loads[0], loads[1]


def initial_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """Slots dealt to the shards in turn."""
    return np.arange(slots) % shards


def rebalanced(owners: np.ndarray, load: np.ndarray, shards: int) -> np.ndarray:
    """``owners`` edited so that shard loads are near equal.

    A shard keeps its largest slots as long as they fit into an equal share; the others go, the
    largest first, to the shard that is emptiest at that moment.
    """
    share = load.sum() / shards
    owners, filled, moved = owners.copy(), [0] * shards, []
    for slot in np.argsort(-load, kind="stable").tolist():
        shard = int(owners[slot])
        if shard < shards and filled[shard] + load[slot] <= share:
            filled[shard] += int(load[slot])
        else:
            moved.append(slot)
    emptiest = [(total, shard) for shard, total in enumerate(filled)]
    heapq.heapify(emptiest)
    for slot in moved:
        total, shard = heapq.heappop(emptiest)
        owners[slot] = shard
        heapq.heappush(emptiest, (total + int(load[slot]), shard))
    return owners


def save_map(spark: SparkSession, path: str, version: int, owners: np.ndarray) -> None:
    """Add one version of the map to the table at ``path``; earlier versions stay."""
    rows = [(version, slot, int(shard)) for slot, shard in enumerate(owners)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, shard) of one version, by default the latest."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.filter(F.col("version") == version).drop("version")


def assign(records: DataFrame, slot_map: DataFrame, rows: np.ndarray, order: str) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, from 0 on.

    Places are counted inside each virtual slot and then shifted by the rows of the shard's earlier
    slots, so no task handles a whole shard.
    """
    sizes = records.sparkSession.createDataFrame(
        [(slot, int(n)) for slot, n in enumerate(rows)], "virtual_slot int, slot_rows long")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy(order)
    # The map has one row per virtual slot, a fixed number.
    return (records.withColumn("position", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("position")).drop("first", "position"))
