"""Sales reports: daily and monthly totals, regions, quarters, sellers, categories, weekdays.

All reports aggregate first (partial aggregation runs map-side, so a hot product, seller or
region only adds to one running total per task) and then work on the small aggregated
result. Windows used afterwards are over calendar months, quarters or the sellers of one
month, whose sizes do not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collections.abc import Mapping, Sequence

from pyspark.sql import Column

from vendalake.functions.dates import iso_weekday, year_month_label
from vendalake.functions.money import TOTAL, ratio_money, sum_money
from vendalake.operators.ordering import ranked

# Column labels of the original reports, in Portuguese: date, count and total of the daily
# report; period, total value, total quantity and average ticket of the monthly report.
ORIGINAL_DAILY_LABELS = {"sale_date": "data_venda", "sale_count": "# QTD", "revenue": "R$ TOTAL"}
ORIGINAL_MONTHLY_LABELS = {
    "year_month": "ano_mes",
    "revenue": "total_vl",
    "units": "total_qtd",
    "avg_ticket": "tkt_medio",
}


def average_ticket(revenue: Column | str = "revenue", units: Column | str = "units") -> Column:
    """Revenue per unit (a ratio of sums), half up to cents; NULL when units are zero."""
    return ratio_money(revenue, units)


def report_projection(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Pick, rename and order a report's columns: ``names`` maps column to output label."""
    return df.select(*[F.col(c).alias(label) for c, label in names.items()])


def order_report(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Total order of a report on ``keys`` (all ascending or all descending)."""
    return df.orderBy(*[F.col(k).desc() if descending else F.col(k).asc() for k in keys])


def daily_sales(silver: DataFrame, null_date_last: bool = True) -> DataFrame:
    """Per sale date, ascending: ``sale_count`` (rows, not units) and ``revenue``.

    Rows whose date is NULL form one row, placed last.
    """
    return (
        silver.groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("sale_count"), sum_money("amount").alias("revenue"))
        .orderBy(F.col("sale_date").asc_nulls_last() if null_date_last else F.col("sale_date"))
    )


def lake_daily_sales(lake: DataFrame) -> DataFrame:
    """Per sale date of the lake table, ascending: row count, revenue and units (repeats count)."""
    return (
        lake.groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            sum_money("amount").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        .orderBy("sale_date")
    )


def monthly_sales(rows: DataFrame, year: str = "sale_year", month: str = "sale_month") -> DataFrame:
    """Revenue, units and average ticket per month, newest first.

    ``avg_ticket`` is revenue per unit (a ratio of sums, so a row with a NULL amount still
    adds its units), rounded half up; NULL when units are zero. The order comes from the
    integer year and month, not from the unpadded label.
    """
    return (
        rows.groupBy(year, month)
        .agg(sum_money("amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
        .orderBy(F.col(year).desc(), F.col(month).desc())
        .select(
            year_month_label(year, month).alias("year_month"),
            "revenue",
            "units",
            average_ticket("revenue", "units").alias("avg_ticket"),
        )
    )


# The monthly report for SQL users, with the same money rules: exact sums, and a ticket per
# unit that is NULL in a month without units.
MONTHLY_SALES_SPARK_SQL = """
SELECT sale_year || '-' || sale_month AS year_month,
       try_cast(sum(amount) AS DECIMAL(20, 2)) AS revenue,
       sum(quantity) AS units,
       try_cast(round(try_divide(revenue, CAST(units AS DECIMAL(20, 0))), 2) AS DECIMAL(20, 2)) AS avg_ticket
FROM IDENTIFIER(:table_name)
GROUP BY sale_year, sale_month
ORDER BY make_date(sale_year, sale_month, 1) DESC
"""


def monthly_sales_sql(spark, table: str) -> DataFrame:
    """The monthly report as a parameterised Spark SQL query over the named lake table."""
    return spark.sql(MONTHLY_SALES_SPARK_SQL, args={"table_name": table})


def region_sales(silver: DataFrame) -> DataFrame:
    """Revenue per region (exact text; NULL is one group) with its rank, best first.

    Equal revenues share a rank and the next rank skips; a NULL revenue ranks last. Ranks
    are computed range by range over the per-region totals (see ``ordering.ranked``).
    """
    totals = silver.groupBy("region").agg(sum_money("amount").alias("revenue"))
    ranks = ranked(totals, "revenue", [F.col("region").asc_nulls_last()])
    return ranks.select("region", "revenue", F.col("rank").cast("int").alias("rank")).orderBy(
        "rank", F.col("region").asc_nulls_last()
    )


def region_quarter_sales(dated_silver: DataFrame) -> DataFrame:
    """Revenue per region, year and quarter; ``is_record`` marks each region's best quarter (ties all)."""
    totals = dated_silver.groupBy(
        "region", "sale_year", F.quarter("sale_date").cast("int").alias("quarter")
    ).agg(sum_money("amount").alias("revenue"))
    best = F.max("revenue").over(Window.partitionBy("region"))
    return totals.withColumn("is_record", F.coalesce(F.col("revenue") == best, F.lit(False)))


def region_monthly_sales(dated_silver: DataFrame) -> DataFrame:
    """Revenue and units per region and month, with the region's share of the month's revenue."""
    totals = dated_silver.groupBy("region", "sale_year", "sale_month").agg(
        F.coalesce(sum_money("amount"), F.lit(0).cast(TOTAL)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("sale_year", "sale_month"))
    share = F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    return totals.withColumn("share", share).select(
        "region", "sale_year", "sale_month", "revenue", "units", "share"
    )


def weekday_sales_profile(dated_silver: DataFrame) -> DataFrame:
    """Sales, revenue, units and distinct sale days per ISO weekday (1 Monday to 7 Sunday)."""
    return dated_silver.groupBy(iso_weekday("sale_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        sum_money("amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("sale_date").alias("days"),
    )


def seller_month_ranking(dated_silver: DataFrame) -> DataFrame:
    """Dense rank of sellers by revenue within each month (NULL seller left out)."""
    totals = (
        dated_silver.where(F.col("seller_id").isNotNull())
        .groupBy("sale_year", "sale_month", "seller_id")
        .agg(F.coalesce(sum_money("amount"), F.lit(0).cast(TOTAL)).alias("revenue"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("sale_year", "sale_month").orderBy(F.col("revenue").desc())
    )
    return totals.withColumn("rank", rank.cast("int"))


def seller_performance(silver: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller found in silver or in the master: revenue, units, sales, customers, ticket.

    Sales are aggregated before the join, so the join sees one row per seller on each side.
    """
    stats = (
        silver.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            sum_money("amount").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("sale_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    master = sellers.select("seller_id", "seller_name", "home_region", "is_active")
    joined = stats.join(master, "seller_id", "full_outer")
    return joined.select(
        "seller_id",
        "seller_name",
        "home_region",
        "is_active",
        "revenue",
        "units",
        F.coalesce("sale_count", F.lit(0).cast("bigint")).alias("sale_count"),
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        ratio_money("revenue", "units").alias("avg_ticket"),
    )


def category_sales(dated_silver: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and sales per product category and year.

    ``in_master`` is false for products missing from the master (their category is NULL).
    Sales are first reduced to one row per product and year (partial aggregation absorbs a
    hot product), so the join to the master sees a catalogue-sized input on both sides.
    """
    per_product = dated_silver.groupBy("product_id", "sale_year").agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("sale_count"),
    )
    master = products.select("product_id", "category", F.lit(True).alias("in_master"))
    joined = per_product.join(master, "product_id", "left")
    return joined.groupBy(
        "category", F.coalesce("in_master", F.lit(False)).alias("in_master"), "sale_year"
    ).agg(
        sum_money("revenue").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sale_count").cast("bigint").alias("sale_count"),
    )
