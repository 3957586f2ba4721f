"""Data-quality jobs over the extract, silver and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake.operators import audits, cleaning
from vendalake.plans.sqlparts import WITH_SILVER
from vendalake.sources.tables import (
    read_customers,
    read_extract,
    read_lake_rows,
    read_products,
    read_sellers,
)

STRICT_DATE_SQL = (
    "(length(sale_date) = 10 AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(sale_date, 1, 4) <> '0000' AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL)"
)


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_sales(read_extract(spark, source_dir))


def unparsable_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date texts the strict ISO rule rejects, most frequent first."""
    return audits.unparsable_sale_dates(read_extract(spark, source_dir))


UNPARSABLE_SALE_DATES_SQL = (
    "SELECT sale_date AS raw_sale_date, count(*) AS rows, count(DISTINCT sale_id) AS sale_ids "
    f"FROM legacy_sales WHERE sale_date IS NOT NULL AND NOT coalesce({STRICT_DATE_SQL}, false) "
    "GROUP BY sale_date ORDER BY rows DESC, raw_sale_date"
)


def recompute_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver sale's total recomputed as quantity x unit price."""
    return audits.recompute_line_totals(_silver(spark, source_dir))


LINE_TOTAL_SQL = (
    "CASE WHEN abs(CAST(quantity AS DECIMAL(38,2)) * unit_price) < 100000000 "
    "THEN CAST(CAST(quantity AS DECIMAL(38,2)) * unit_price AS DECIMAL(10,2)) END"
)

RECOMPUTE_LINE_TOTALS_SQL = (
    WITH_SILVER
    + f"SELECT sale_id, quantity, unit_price, amount, {LINE_TOTAL_SQL} AS line_total FROM silver"
)


def amount_mismatch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales whose stored amount disagrees with quantity x unit price."""
    return audits.amount_mismatch_audit(_silver(spark, source_dir))


AMOUNT_MISMATCH_AUDIT_SQL = (
    WITH_SILVER
    + "SELECT sale_id, sale_date, quantity, unit_price, amount, line_total, "
    "CAST(amount - line_total AS DECIMAL(11,2)) AS difference FROM ("
    f"SELECT *, {LINE_TOTAL_SQL} AS line_total FROM silver) t "
    "WHERE amount IS NOT NULL AND line_total IS NOT NULL AND amount <> line_total ORDER BY sale_id"
)


def duplicate_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated sale ids: copies, distinct versions and the columns that disagree."""
    return audits.duplicate_id_conflicts(read_extract(spark, source_dir))


_CONFLICT_COLUMNS = [
    "sale_date", "product_id", "customer_id", "quantity", "unit_price", "amount",
    "seller_id", "region", "extracted_at",
]

DUPLICATE_ID_CONFLICTS_SQL = (
    "SELECT sale_id, count(*) AS copies, count(DISTINCT (sale_id, sale_date, product_id, customer_id, quantity, "
    "unit_price, amount, seller_id, region, extracted_at)) AS versions, list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in _CONFLICT_COLUMNS
    )
    + "], lambda x: x IS NOT NULL) AS differing_columns FROM legacy_sales GROUP BY sale_id HAVING count(*) > 1"
)


def region_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw region text against the clean names and the 50-character limit."""
    return audits.region_value_audit(read_extract(spark, source_dir))


REGION_VALUE_AUDIT_SQL = (
    "SELECT region, count(*) AS rows, "
    "coalesce(region IN ('Sudeste', 'Sul', 'Nordeste', 'Centro', 'Norte', 'Leste', 'Oeste'), false) AS is_clean, "
    "CAST(length(region) AS INTEGER) AS length, length(region) > 50 AS too_long "
    "FROM legacy_sales GROUP BY region"
)


def late_arriving_sales(spark: SparkSession, source_dir: str, threshold_days: int = 7) -> DataFrame:
    """Per sale month: sales pulled more than ``threshold_days`` after they happened."""
    return audits.late_arriving_sales(cleaning.dated(_silver(spark, source_dir)), threshold_days)


LATE_ARRIVING_SALES_SQL = (
    WITH_SILVER
    + "SELECT sale_year, sale_month, count(*) AS late_rows, CAST(sum(amount) AS DECIMAL(20,2)) AS late_revenue, "
    "CAST(max(delay) AS INTEGER) AS max_delay_days FROM ("
    "SELECT *, datediff('day', sale_date, CAST(extracted_at AS DATE)) AS delay FROM dated) t "
    "WHERE delay > 7 GROUP BY sale_year, sale_month"
)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product, seller and customer ids of silver missing from their masters."""
    return audits.orphan_references(
        _silver(spark, source_dir),
        read_products(spark, source_dir),
        read_sellers(spark, source_dir),
        read_customers(spark, source_dir),
    )


ORPHAN_REFERENCES_SQL = (
    WITH_SILVER
    + "SELECT 'product' AS dimension, product_id AS id, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue "
    "FROM silver WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master) GROUP BY 2 "
    "UNION ALL SELECT 'seller', seller_id, count(*), CAST(sum(amount) AS DECIMAL(20,2)) "
    "FROM silver WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM seller_master) GROUP BY 2 "
    "UNION ALL SELECT 'customer', customer_id, count(*), CAST(sum(amount) AS DECIMAL(20,2)) "
    "FROM silver WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master) GROUP BY 2"
)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and share per column of the raw extract."""
    return audits.column_null_profile(read_extract(spark, source_dir))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"CASE WHEN count(*) > 0 THEN CAST(count(*) - count({c}) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share "
    "FROM legacy_sales"
    for c in ["sale_id"] + _CONFLICT_COLUMNS
)


def quantity_outliers(spark: SparkSession, source_dir: str, upper_limit: int = 1000) -> DataFrame:
    """Silver sales with zero, negative or implausibly large quantities."""
    return audits.quantity_outliers(_silver(spark, source_dir), upper_limit)


QUANTITY_OUTLIERS_SQL = (
    WITH_SILVER
    + "SELECT sale_id, sale_date, product_id, quantity, amount, "
    "CASE WHEN quantity = 0 THEN 'zero' WHEN quantity < 0 THEN 'negative' ELSE 'large' END AS kind "
    "FROM silver WHERE quantity <= 0 OR quantity > 1000"
)


def extract_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extraction day: rows pulled, new sale ids and repeat rows."""
    return audits.extract_arrivals(read_extract(spark, source_dir))


EXTRACT_ARRIVALS_SQL = (
    "WITH f AS (SELECT CAST(min(extracted_at) AS DATE) AS d FROM legacy_sales GROUP BY sale_id), "
    "n AS (SELECT d, count(*) AS new_ids FROM f GROUP BY d), "
    "r AS (SELECT CAST(extracted_at AS DATE) AS d, count(*) AS rows FROM legacy_sales GROUP BY 1) "
    "SELECT r.d AS extract_day, rows, coalesce(new_ids, 0) AS new_ids, rows - coalesce(new_ids, 0) AS repeat_rows "
    "FROM r LEFT JOIN n ON r.d = n.d"
)


def lake_repeat_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales stored more than once in the lake and the revenue the extra copies add."""
    return audits.lake_repeat_audit(read_lake_rows(spark, source_dir))


LAKE_REPEAT_AUDIT_SQL = (
    "SELECT sale_id, count(*) AS copies, count(DISTINCT (sale_id, sale_date, product_id, customer_id, quantity, "
    "unit_price, amount, seller_id, region, processed_on, sale_year, sale_month, sale_day)) AS versions, "
    "CAST(sum(amount) - max(amount) AS DECIMAL(20,2)) AS extra_revenue FROM lake_sales GROUP BY sale_id HAVING count(*) > 1"
)


def lake_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver against the lake per sale date: rows and revenue on each side and whether they match."""
    return audits.lake_source_reconciliation(
        cleaning.dated(_silver(spark, source_dir)), read_lake_rows(spark, source_dir)
    )


LAKE_SOURCE_RECONCILIATION_SQL = (
    WITH_SILVER
    + ", s AS (SELECT sale_date, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS rev FROM dated GROUP BY 1),"
    " l AS (SELECT sale_date, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS rev FROM lake_sales GROUP BY 1)\n"
    "SELECT coalesce(s.sale_date, l.sale_date) AS sale_date, coalesce(s.n, 0) AS source_rows, coalesce(l.n, 0) AS lake_rows, "
    "s.rev AS source_revenue, l.rev AS lake_revenue, "
    "coalesce(s.n, 0) = coalesce(l.n, 0) AND s.rev IS NOT DISTINCT FROM l.rev AS matches "
    "FROM s FULL OUTER JOIN l ON s.sale_date = l.sale_date ORDER BY 1"
)


def price_list_deviation(spark: SparkSession, source_dir: str, tolerance: float = 0.10) -> DataFrame:
    """Per product: silver sales priced more than 10% away from the catalogue's list price."""
    return audits.price_list_deviation(_silver(spark, source_dir), read_products(spark, source_dir), tolerance)


_DEVIATES = "abs(s.unit_price - p.list_price) > p.list_price * 0.10"

PRICE_LIST_DEVIATION_SQL = (
    WITH_SILVER
    + "SELECT p.product_id, p.list_price, count(s.unit_price) AS priced_sales, "
    f"count(*) FILTER (WHERE {_DEVIATES}) AS deviating_sales, "
    "min(s.unit_price) AS min_unit_price, max(s.unit_price) AS max_unit_price, "
    f"CAST(count(*) FILTER (WHERE {_DEVIATES}) AS DOUBLE) / nullif(count(s.unit_price), 0) AS deviating_share "
    "FROM product_master p LEFT JOIN silver s ON s.product_id = p.product_id GROUP BY p.product_id, p.list_price"
)


def seller_region_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: silver sales booked outside the seller's home region."""
    return audits.seller_region_mismatch(_silver(spark, source_dir), read_sellers(spark, source_dir))


SELLER_REGION_MISMATCH_SQL = (
    WITH_SILVER
    + "SELECT s.seller_id, m.home_region, count(*) AS sales, "
    "count(*) FILTER (WHERE lower(trim(s.region, e' \\t\\n\\r')) <> lower(m.home_region)) AS outside_sales, "
    "CAST(sum(s.amount) FILTER (WHERE lower(trim(s.region, e' \\t\\n\\r')) <> lower(m.home_region)) AS DECIMAL(20,2)) AS outside_revenue, "
    "CAST(count(*) FILTER (WHERE lower(trim(s.region, e' \\t\\n\\r')) <> lower(m.home_region)) AS DOUBLE) / count(*) AS outside_share "
    "FROM silver s JOIN seller_master m ON s.seller_id = m.seller_id "
    "WHERE s.region IS NOT NULL AND m.home_region IS NOT NULL GROUP BY s.seller_id, m.home_region"
)
