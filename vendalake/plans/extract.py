"""Jobs over the raw extract: silver, its daily report and layer counts, load preparation,
the monthly report straight from silver, and the sample printout."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vendalake.operators import cleaning, reports
from vendalake.plans.sqlparts import LOADABLE_SQL, WITH_SILVER, label_sql, ratio_sql
from vendalake.session import job_folder
from vendalake.sources.tables import read_extract

log = logging.getLogger(__name__)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the extract: strict ISO dates, exactly one row per sale id, repeatable survivor."""
    return cleaning.silver_sales(read_extract(spark, source_dir))


SILVER_SALES_SQL = (
    WITH_SILVER
    + "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, "
    "seller_id, region, extracted_at FROM silver"
)


def extract_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and revenue per sale date of silver, dates ascending, undated rows last.

    Bronze and silver row counts are observed while the report is computed (one pass),
    logged and written next to the report (``<job folder>/layer_counts``); the report is
    written under the job's folder (``<job folder>/report``) and read back.
    """
    bronze_seen, silver_seen = Observation("bronze"), Observation("silver")
    bronze = read_extract(spark, source_dir).observe(bronze_seen, F.count(F.lit(1)).alias("rows"))
    silver = cleaning.silver_sales(bronze).observe(silver_seen, F.count(F.lit(1)).alias("rows"))
    folder = job_folder(spark, "extract_daily_report")
    reports.daily_sales(silver).write.parquet(f"{folder}/report")
    counts = (int(bronze_seen.get["rows"]), int(silver_seen.get["rows"]))
    log.info("extract daily report: bronze rows %s, silver rows %s", *counts)
    spark.createDataFrame([counts], "bronze_rows BIGINT, silver_rows BIGINT").write.parquet(f"{folder}/layer_counts")
    return spark.read.parquet(f"{folder}/report").orderBy(F.col("sale_date").asc_nulls_last())


EXTRACT_DAILY_REPORT_SQL = (
    WITH_SILVER
    + "SELECT sale_date, count(*) AS sale_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue "
    "FROM silver GROUP BY sale_date ORDER BY sale_date NULLS LAST"
)


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw extract and of silver, in one row."""
    return cleaning.layer_counts(read_extract(spark, source_dir))


LAYER_COUNTS_SQL = (
    WITH_SILVER
    + "SELECT (SELECT count(*) FROM legacy_sales) AS bronze_rows, "
    "(SELECT count(*) FROM silver) AS silver_rows"
)


def stamp_load_columns(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None
) -> DataFrame:
    """Silver rows with the processing date and integer year, month and day keys."""
    return cleaning.stamp_load_columns(cleaning.silver_sales(read_extract(spark, source_dir)), on)


STAMP_LOAD_COLUMNS_SQL = (
    WITH_SILVER
    + "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, "
    "seller_id, region, extracted_at, current_date AS processed_on, "
    "CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month, "
    "CAST(day(sale_date) AS INTEGER) AS sale_day FROM silver"
)


def first_sales_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` silver rows with the smallest sale ids, in ascending order."""
    silver = cleaning.silver_sales(read_extract(spark, source_dir))
    return cleaning.preview(silver, n, ["sale_id"])


FIRST_SALES_PREVIEW_SQL = (
    WITH_SILVER
    + "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, "
    "seller_id, region, extracted_at FROM silver ORDER BY sale_id LIMIT 5"
)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and average ticket per month from silver, newest month first."""
    silver = cleaning.silver_sales(read_extract(spark, source_dir))
    return reports.monthly_sales(cleaning.dated(silver))


MONTHLY_SALES_SQL = (
    WITH_SILVER
    + "SELECT " + label_sql("sale_year", "sale_month") + " AS year_month, "
    "CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    + ratio_sql("sum(amount)", "sum(quantity)") + " AS avg_ticket "
    "FROM dated GROUP BY sale_year, sale_month ORDER BY sale_year DESC, sale_month DESC"
)


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows the lake contract refuses, with every broken rule."""
    silver = cleaning.silver_with_raw_date(read_extract(spark, source_dir))
    return cleaning.contract_violations(silver)


CONTRACT_VIOLATIONS_SQL = (
    WITH_SILVER
    + "SELECT sale_id, raw_sale_date, list_filter([CASE WHEN sale_date IS NULL THEN 'null_sale_date' END, "
    "CASE WHEN product_id IS NULL THEN 'null_product_id' END, "
    "CASE WHEN customer_id IS NULL THEN 'null_customer_id' END, "
    "CASE WHEN quantity IS NULL THEN 'null_quantity' END, "
    "CASE WHEN seller_id IS NULL THEN 'null_seller_id' END, "
    "CASE WHEN length(region) > 50 THEN 'long_region' END], lambda x: x IS NOT NULL) AS reasons "
    "FROM silver WHERE NOT (" + LOADABLE_SQL + ")"
)
