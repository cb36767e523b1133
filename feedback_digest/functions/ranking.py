"""Global ranking without funnelling a table through one task.

A window with no ``partitionBy`` sorts the whole table in a single task. ``global_rank`` instead
range-partitions the table by the ranking order, numbers rows inside each range, and adds the row
counts (and running totals) of all earlier ranges, which form a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                running_sum_of: str | None = None, running_col: str = "running_total") -> DataFrame:
    """``df`` with ``rank_col`` (1, 2, ... in ``order``, which must be a total order) and, when
    ``running_sum_of`` is given, ``running_col``: the sum of that column over ranks 1..rank."""
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    in_range = Window.partitionBy("_range").orderBy(*order)
    ranked = ranged.withColumn("_pos", F.row_number().over(in_range))
    aggs = [F.count(F.lit(1)).alias("_range_rows")]
    if running_sum_of is not None:
        ranked = ranked.withColumn(
            "_in_range_total",
            F.sum(running_sum_of).over(in_range.rowsBetween(Window.unboundedPreceding, 0)),
        )
        aggs.append(F.sum(running_sum_of).alias("_range_total"))
    sizes = ranked.groupBy("_range").agg(*aggs)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        *([F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_total_before")]
          if running_sum_of is not None else []),
    )
    # One row per range partition: bounded by the shuffle partition count, not by the data.
    out = ranked.join(F.broadcast(offsets), "_range").withColumn(
        rank_col, (F.col("_rows_before") + F.col("_pos")).cast("long")
    )
    if running_sum_of is not None:
        out = out.withColumn(running_col, F.col("_total_before") + F.col("_in_range_total"))
    return out.drop("_range", "_pos", "_range_rows", "_rows_before", "_in_range_total",
                    "_range_total", "_total_before")
