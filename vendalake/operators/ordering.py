"""Positions, ranks and running sums over a global order, without one-task windows.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task. Here the
rows are instead range-partitioned on the order (Spark samples the keys to pick the
ranges), sorted inside each range, and checkpointed so that every row's range is fixed
even if a task is retried. Each range then numbers its rows and sums its values on its own;
the per-range counts and totals, one row per range, give each range its starting offset.
Only the offsets table (as many rows as there are ranges) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.session import shared_folder


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    running: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Add ``position`` (1..N in ``order``) and, with ``running``, ``running_sum`` (the sum of
    that column over this row and all rows before it). ``order`` must be a total order."""
    spark = df.sparkSession
    shared_folder(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {"_local_pos": F.row_number().over(inside)}
    totals = [F.count(F.lit(1)).alias("_n")]
    if running:
        local["_local_sum"] = F.sum(running).over(upto)
        totals.append(F.sum(running).alias("_s"))
    numbered = ranged.withColumns(local)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range").agg(*totals)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_offset"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_offset")] if running else []),
    )
    out = numbered.join(F.broadcast(offsets), "_range").withColumn(
        "position", (F.col("_local_pos") + F.col("_pos_offset")).cast("int")
    )
    if running:
        out = out.withColumn("running_sum", F.col("_local_sum") + F.col("_sum_offset"))
    return out.drop("_range", "_local_pos", "_pos_offset", "_local_sum", "_sum_offset")


def ranked(df: DataFrame, value: str, tie_break: Sequence[Column], descending: bool = True) -> DataFrame:
    """Add ``rank``: 1 for the best ``value``, equal values share a rank and the next rank
    skips (1, 1, 3); NULL values rank last. ``tie_break`` completes the order for positions."""
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    numbered = ordered_positions(df, [key, *tie_break])
    first = numbered.groupBy(value).agg(F.min("position").alias("rank"))
    return numbered.join(first, numbered[value].eqNullSafe(first[value])).drop(first[value]).drop("position")
