"""Top-k rankings, the ABC (Pareto) classes and the dashboard figures.

Top-k is ``orderBy(...).limit(k)``, which Spark plans as ``TakeOrderedAndProject``: every
task keeps its own best k and only those reach the final merge. Positions are numbered on
the k rows that remain. Ties are broken by ascending key, so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.functions.dates import year_month_label
from vendalake.functions.money import sum_money
from vendalake.operators.ordering import ordered_positions
from vendalake.session import shared_folder


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``position`` 1..k in that order."""
    best = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.withColumn("position", position)


def top_months(dated_silver: DataFrame, k: int) -> DataFrame:
    """The k year-months with the highest revenue; ties go to the earlier month."""
    totals = (
        dated_silver.groupBy("sale_year", "sale_month")
        .agg(sum_money("amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k(totals, k, [F.col("revenue").desc(), F.col("sale_year"), F.col("sale_month")])
    return ranked.select(
        "position", year_month_label("sale_year", "sale_month").alias("year_month"), "revenue"
    )


def _top_by_key(silver: DataFrame, key: str, k: int, measure: str, agg: Column) -> DataFrame:
    totals = (
        silver.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(agg.alias(measure))
        .where(F.col(measure).isNotNull())
    )
    ranked = top_k(totals, k, [F.col(measure).desc(), F.col(key)])
    return ranked.select("position", key, measure)


def top_products(silver: DataFrame, k: int, by: str = "revenue") -> DataFrame:
    """Best-selling products by ``revenue``, ``units`` or ``sale_count`` (rows)."""
    aggs = {
        "revenue": sum_money("amount"),
        "units": F.sum("quantity").cast("bigint"),
        "sale_count": F.count(F.lit(1)),
    }
    return _top_by_key(silver, "product_id", k, by, aggs[by])


def top_sellers(silver: DataFrame, k: int) -> DataFrame:
    """The k sellers with the highest revenue."""
    return _top_by_key(silver, "seller_id", k, "revenue", sum_money("amount"))


def top_customers(silver: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """The k customers who spent the most, with their names from the master.

    The master is joined to the broadcast winners, k rows, and then the winners to the names
    found, so that the master itself is never shuffled.
    """
    totals = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sale_count"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k(totals, k, [F.col("revenue").desc(), F.col("customer_id")])
    shared_folder(silver.sparkSession)
    ranked = ranked.checkpoint()
    names = customers.select("customer_id", "customer_name").join(F.broadcast(ranked.select("customer_id")), "customer_id")
    return ranked.join(F.broadcast(names), "customer_id", "left").select(
        "position", "customer_id", "customer_name", "revenue", "sale_count"
    )


def product_abc_classes(silver: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Class products A, B or C by their cumulative share of revenue (Pareto view).

    Only products with revenue above zero take part, ordered by revenue descending and
    product id. The running sum is computed range by range (see ``ordered_positions``), so
    no task holds the whole catalogue.
    """
    shared_folder(silver.sparkSession)
    totals = (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_money("amount").alias("revenue"))
        .where(F.col("revenue") > 0)
        .checkpoint()
    )
    numbered = ordered_positions(totals, [F.col("revenue").desc(), F.col("product_id")], running="revenue")
    total = totals.agg(F.sum("revenue")).scalar()
    share = F.col("running_sum").cast("double") / total.cast("double")
    return numbered.select(
        "product_id",
        "revenue",
        "position",
        share.alias("cumulative_share"),
    ).withColumn(
        "abc_class",
        F.when(F.col("cumulative_share") <= a_share, "A")
        .when(F.col("cumulative_share") <= b_share, "B")
        .otherwise("C"),
    )


def _best(totals: DataFrame, metric: str, label: Column, order: Sequence[Column]) -> DataFrame:
    return (
        totals.orderBy(*order)
        .limit(1)
        .select(F.lit(metric).alias("metric"), label.alias("label"), "revenue")
    )


def sales_dashboard(silver: DataFrame) -> DataFrame:
    """The dashboard's key figures as (metric, label, revenue) rows.

    best_month, best_product, best_seller, best_region and worst_region, plus one
    record_quarter row per region. Groups with a NULL key or NULL revenue are left out;
    ties go to the earlier month, the smaller id, the region first in code-point order and
    the earliest quarter. All totals come from one pass over silver.
    """
    shared_folder(silver.sparkSession)
    rev = F.col("revenue")
    keys = ["product_id", "seller_id", "region", "sale_year", "sale_month", "quarter"]
    sets = {"month": ["sale_year", "sale_month"], "product": ["product_id"], "seller": ["seller_id"], "region": ["region"], "quarter": ["region", "sale_year", "quarter"]}
    parts = silver.select(
        "product_id", "seller_id", "region", "amount", F.year("sale_date").alias("sale_year"),
        F.month("sale_date").alias("sale_month"), F.quarter("sale_date").alias("quarter"),
    )
    grouped = parts.groupingSets([[F.col(c) for c in own] for own in sets.values()], *keys)
    totals = grouped.agg(F.grouping_id(*keys).alias("set"), sum_money("amount").alias("revenue")).where(rev.isNotNull()).checkpoint()

    def of(name: str) -> DataFrame:
        """The totals of one grouping set; its bits are set for the keys it leaves out."""
        own = sets[name]
        set_id = sum(1 << len(keys) - 1 - i for i, key in enumerate(keys) if key not in own)
        return totals.where(F.col("set") == set_id).dropna(subset=own)

    quarter_label = F.concat("region", F.lit(" "), F.col("sale_year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string"))
    record = F.row_number().over(Window.partitionBy("region").orderBy(rev.desc(), "sale_year", "quarter"))
    figures = [
        _best(of("month"), "best_month", year_month_label("sale_year", "sale_month"), [rev.desc(), F.col("sale_year"), F.col("sale_month")]),
        _best(of("product"), "best_product", F.col("product_id").cast("string"), [rev.desc(), F.col("product_id")]),
        _best(of("seller"), "best_seller", F.col("seller_id").cast("string"), [rev.desc(), F.col("seller_id")]),
        _best(of("region"), "best_region", F.col("region"), [rev.desc(), F.col("region")]),
        _best(of("region"), "worst_region", F.col("region"), [rev.asc(), F.col("region")]),
        of("quarter").withColumn("n", record).where("n = 1").select(F.lit("record_quarter").alias("metric"), quarter_label.alias("label"), "revenue"),
    ]
    return reduce(DataFrame.unionByName, figures)
