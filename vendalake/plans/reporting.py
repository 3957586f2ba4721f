"""Reporting jobs over silver and over the lake table: months, regions, quarters, rankings,
sellers, categories, weekdays, the dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake.operators import cleaning, rankings, reports
from vendalake.plans.sqlparts import WITH_SILVER, label_sql, ratio_sql
from vendalake.sources.lake import month_scan
from vendalake.sources.tables import (
    read_extract,
    read_lake_rows,
    read_products,
    read_sellers,
)

# Length of the registered top-k reports.
TOP_K = 10


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_sales(read_extract(spark, source_dir))


def _dated(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dated(_silver(spark, source_dir))


def monthly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: revenue, units and average ticket per month over the lake table, newest first.

    Reads four columns of the lake; partial aggregation per task, one small shuffle.
    """
    return reports.monthly_sales(read_lake_rows(spark, source_dir))


MONTHLY_SALES_REPORT_SQL = (
    "SELECT " + label_sql("sale_year", "sale_month") + " AS year_month, "
    "CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    + ratio_sql("sum(amount)", "sum(quantity)") + " AS avg_ticket "
    "FROM lake_sales GROUP BY sale_year, sale_month ORDER BY sale_year DESC, sale_month DESC"
)


def lake_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sale count, revenue and units read from the lake table."""
    return reports.lake_daily_sales(read_lake_rows(spark, source_dir))


LAKE_DAILY_SALES_SQL = (
    "SELECT sale_date, count(*) AS sale_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(quantity) AS BIGINT) AS units FROM lake_sales GROUP BY sale_date ORDER BY sale_date"
)


def lake_month_scan(spark: SparkSession, source_dir: str, year: int = 2023, month: int = 7) -> DataFrame:
    """Every lake row of one month, partition columns included, repeats kept."""
    return month_scan(read_lake_rows(spark, source_dir), year, month)


LAKE_MONTH_SCAN_SQL = "SELECT * FROM lake_sales WHERE sale_year = 2023 AND sale_month = 7"


def region_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per region with its rank (1, 1, 3 on ties), best first."""
    return reports.region_sales(_silver(spark, source_dir))


REGION_SALES_SQL = (
    WITH_SILVER
    + "SELECT region, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank "
    "FROM (SELECT region, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM silver GROUP BY region) t "
    "ORDER BY rank, region NULLS LAST"
)


def region_quarter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per region and quarter, marking each region's record quarter."""
    return reports.region_quarter_sales(_dated(spark, source_dir))


REGION_QUARTER_SALES_SQL = (
    WITH_SILVER
    + "SELECT region, sale_year, quarter, revenue, "
    "coalesce(revenue = max(revenue) OVER (PARTITION BY region), false) AS is_record FROM ("
    "SELECT region, sale_year, CAST(quarter(sale_date) AS INTEGER) AS quarter, "
    "CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM dated GROUP BY ALL) t"
)


def region_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per region and month, with the region's share of the month."""
    return reports.region_monthly_sales(_dated(spark, source_dir))


REGION_MONTHLY_SALES_SQL = (
    WITH_SILVER
    + "SELECT region, sale_year, sale_month, revenue, units, "
    "CASE WHEN sum(revenue) OVER w <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER w AS DOUBLE) END AS share "
    "FROM (SELECT region, sale_year, sale_month, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units "
    "FROM dated GROUP BY ALL) t WINDOW w AS (PARTITION BY sale_year, sale_month)"
)


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, revenue, units and sale days per ISO weekday."""
    return reports.weekday_sales_profile(_dated(spark, source_dir))


WEEKDAY_SALES_PROFILE_SQL = (
    WITH_SILVER
    + "SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, count(*) AS sale_count, "
    "CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    "count(DISTINCT sale_date) AS days FROM dated GROUP BY 1"
)


def seller_month_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by revenue within each month (dense rank)."""
    return reports.seller_month_ranking(_dated(spark, source_dir))


SELLER_MONTH_RANKING_SQL = (
    WITH_SILVER
    + "SELECT sale_year, sale_month, seller_id, revenue, "
    "CAST(dense_rank() OVER (PARTITION BY sale_year, sale_month ORDER BY revenue DESC) AS INTEGER) AS rank "
    "FROM (SELECT sale_year, sale_month, seller_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue "
    "FROM dated WHERE seller_id IS NOT NULL GROUP BY ALL) t"
)


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: revenue, units, sales, distinct customers and ticket, with master attributes."""
    return reports.seller_performance(_silver(spark, source_dir), read_sellers(spark, source_dir))


SELLER_PERFORMANCE_SQL = (
    WITH_SILVER
    + "SELECT coalesce(s.seller_id, m.seller_id) AS seller_id, m.seller_name, m.home_region, m.is_active, "
    "s.revenue, s.units, coalesce(s.sale_count, 0) AS sale_count, coalesce(s.customers, 0) AS customers, "
    + ratio_sql("s.revenue", "s.units") + " AS avg_ticket "
    "FROM (SELECT seller_id, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    "count(*) AS sale_count, count(DISTINCT customer_id) AS customers FROM silver "
    "WHERE seller_id IS NOT NULL GROUP BY seller_id) s FULL OUTER JOIN seller_master m ON s.seller_id = m.seller_id"
)


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and sales per product category and year."""
    return reports.category_sales(_dated(spark, source_dir), read_products(spark, source_dir))


CATEGORY_SALES_SQL = (
    WITH_SILVER
    + "SELECT p.category, p.product_id IS NOT NULL AS in_master, d.sale_year, "
    "CAST(sum(d.amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(d.quantity) AS BIGINT) AS units, "
    "count(*) AS sale_count FROM dated d LEFT JOIN product_master p ON d.product_id = p.product_id "
    "GROUP BY 1, 2, 3"
)


def top_months(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k year-months with the highest revenue."""
    return rankings.top_months(_dated(spark, source_dir), k)


TOP_MONTHS_SQL = (
    WITH_SILVER
    + "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, sale_year, sale_month) AS INTEGER) AS position, "
    + label_sql("sale_year", "sale_month") + " AS year_month, revenue FROM ("
    "SELECT sale_year, sale_month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM dated GROUP BY ALL) t "
    f"WHERE revenue IS NOT NULL ORDER BY position LIMIT {TOP_K}"
)


def _top_sql(key: str, measure: str, agg: str) -> str:
    return (
        WITH_SILVER
        + f"SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, {key}) AS INTEGER) AS position, {key}, {measure} "
        f"FROM (SELECT {key}, {agg} AS {measure} FROM silver WHERE {key} IS NOT NULL GROUP BY {key}) t "
        f"WHERE {measure} IS NOT NULL ORDER BY position LIMIT {TOP_K}"
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k products with the highest revenue."""
    return rankings.top_products(_silver(spark, source_dir), k, "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = _top_sql("product_id", "revenue", "CAST(sum(amount) AS DECIMAL(20,2))")


def top_products_by_units(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k products with the most units sold."""
    return rankings.top_products(_silver(spark, source_dir), k, "units")


TOP_PRODUCTS_BY_UNITS_SQL = _top_sql("product_id", "units", "CAST(sum(quantity) AS BIGINT)")


def top_products_by_sales(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k products sold in the most sales (rows, not units)."""
    return rankings.top_products(_silver(spark, source_dir), k, "sale_count")


TOP_PRODUCTS_BY_SALES_SQL = _top_sql("product_id", "sale_count", "count(*)")


def top_sellers(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k sellers with the highest revenue."""
    return rankings.top_sellers(_silver(spark, source_dir), k)


TOP_SELLERS_SQL = _top_sql("seller_id", "revenue", "CAST(sum(amount) AS DECIMAL(20,2))")


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products classed A, B or C by cumulative share of revenue."""
    return rankings.product_abc_classes(_silver(spark, source_dir))


PRODUCT_ABC_CLASSES_SQL = (
    WITH_SILVER
    + "SELECT product_id, revenue, position, cumulative_share, "
    "CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class "
    "FROM (SELECT product_id, revenue, "
    "CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS position, "
    "CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) "
    "/ CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share "
    "FROM (SELECT product_id, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM silver "
    "WHERE product_id IS NOT NULL GROUP BY product_id) t WHERE revenue > 0) u"
)


def sales_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's key figures: best month, product, seller, best and worst region, and
    each region's record quarter."""
    return rankings.sales_dashboard(_silver(spark, source_dir))


SALES_DASHBOARD_SQL = (
    WITH_SILVER
    + ", months AS (SELECT sale_year, sale_month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM dated GROUP BY ALL),"
    " products AS (SELECT product_id, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM silver WHERE product_id IS NOT NULL GROUP BY ALL),"
    " sellers AS (SELECT seller_id, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM silver WHERE seller_id IS NOT NULL GROUP BY ALL),"
    " regions AS (SELECT region, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM silver WHERE region IS NOT NULL GROUP BY ALL),"
    " quarters AS (SELECT region, sale_year, quarter(sale_date) AS q, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue "
    "   FROM dated WHERE region IS NOT NULL GROUP BY ALL)\n"
    "(SELECT 'best_month' AS metric, " + label_sql("sale_year", "sale_month") + " AS label, revenue FROM months "
    " WHERE revenue IS NOT NULL ORDER BY revenue DESC, sale_year, sale_month LIMIT 1)"
    " UNION ALL (SELECT 'best_product', CAST(product_id AS VARCHAR), revenue FROM products WHERE revenue IS NOT NULL "
    " ORDER BY revenue DESC, product_id LIMIT 1)"
    " UNION ALL (SELECT 'best_seller', CAST(seller_id AS VARCHAR), revenue FROM sellers WHERE revenue IS NOT NULL "
    " ORDER BY revenue DESC, seller_id LIMIT 1)"
    " UNION ALL (SELECT 'best_region', region, revenue FROM regions WHERE revenue IS NOT NULL ORDER BY revenue DESC, region LIMIT 1)"
    " UNION ALL (SELECT 'worst_region', region, revenue FROM regions WHERE revenue IS NOT NULL ORDER BY revenue ASC, region LIMIT 1)"
    " UNION ALL (SELECT 'record_quarter', region || ' ' || CAST(sale_year AS VARCHAR) || '-Q' || CAST(q AS VARCHAR), revenue "
    " FROM quarters WHERE revenue IS NOT NULL QUALIFY row_number() OVER (PARTITION BY region ORDER BY revenue DESC, sale_year, q) = 1)"
)
