"""Global positions, running sums and ranks computed range by range equal a one-task window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vendalake.operators.ordering import ordered_positions, ranked


def test_positions_and_running_sums_match_window(spark):
    df = spark.range(0, 3000).select(
        F.col("id"), ((F.col("id") * 7919) % 101).alias("v"), ((F.col("id") * 31) % 13).cast("decimal(10,2)").alias("amount")
    )
    order = [F.col("v").desc(), F.col("id")]
    got = ordered_positions(df, order, running="amount", parts=7)
    w = Window.orderBy(*order)
    want = df.select(
        "id",
        F.row_number().over(w).alias("position"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_sum"),
    )
    assert sorted(map(tuple, got.select("id", "position", "running_sum").collect())) == sorted(map(tuple, want.collect()))


def test_rank_with_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", None), ("e", 9), ("f", None)], "k STRING, v INT")
    got = {r.k: r.rank for r in ranked(df, "v", [F.col("k")]).collect()}
    assert got == {"e": 1, "a": 2, "b": 2, "c": 4, "d": 5, "f": 5}
