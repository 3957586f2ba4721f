"""Tables stored for others to read: the silver snapshot, the wide table for dashboards and the
sales consolidated from every source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.functions.dates import add_date_parts
from vendalake.operators import cleaning
from vendalake.operators.changes import UPSERT_OPS
from vendalake.operators.versions import newest_versions
from vendalake.plans.sqlparts import LOADABLE_SQL, STRICT_DATE_VALUE_SQL, WITH_SILVER
from vendalake.session import job_folder, shared_folder
from vendalake.sources.lake import partitioned_write, rebalance
from vendalake.sources.tables import (
    read_changes, read_customers, read_extract, read_lake_rows, read_products, read_sellers, read_table,
)

SNAPSHOT_DDL = schema.EXTRACT_DDL.replace("sale_date STRING", "sale_date DATE") + ", sale_year INT, sale_month INT"


def store_silver(silver: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at ``path`` with ``silver``, partitioned by sale year and month; return it as stored.

    The reports take the snapshot wherever they take silver rows. Rows without a date are in a
    partition of their own, with both keys NULL.
    """
    months = ["sale_year", "sale_month"]
    rows = silver.withColumns({"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")})
    rebalance(rows, months).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*months).parquet(path)
    return silver.sparkSession.read.schema(SNAPSHOT_DDL).parquet(path)


def silver_snapshot(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Clean the extract once and store the silver rows."""
    silver = cleaning.silver_sales(read_extract(spark, source_dir))
    return store_silver(silver, path or f"{job_folder(spark, 'silver_snapshot')}/silver")


SILVER_SNAPSHOT_SQL = (
    WITH_SILVER
    + f"SELECT {', '.join(schema.EXTRACT_COLUMNS)}, CAST(year(sale_date) AS INTEGER) AS sale_year, "
    "CAST(month(sale_date) AS INTEGER) AS sale_month FROM silver"
)


def enrich(silver: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver sale with its product's, seller's and customer's details; NULL where a master lacks the id."""
    return (
        silver.select(*schema.SALE_COLUMNS)
        .join(products.select("product_id", "product_name", "category"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_name", "home_region"), "seller_id", "left")
        .join(customers.select("customer_id", "customer_name", F.col("city").alias("customer_city")), "customer_id", "left")
        .select(*schema.SALE_COLUMNS, "product_name", "category", "seller_name", "home_region", "customer_name", "customer_city")
    )


def enriched_sales(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store the wide table for dashboards and return it."""
    path = path or f"{job_folder(spark, 'enriched_sales')}/sales"
    silver = cleaning.silver_sales(read_extract(spark, source_dir))
    wide = enrich(silver, read_products(spark, source_dir), read_sellers(spark, source_dir), read_customers(spark, source_dir))
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ENRICHED_SALES_SQL = (
    WITH_SILVER
    + f"SELECT {', '.join('s.' + c for c in schema.SALE_COLUMNS)}, product_name, category, seller_name, home_region, customer_name, "
    "city AS customer_city FROM silver s LEFT JOIN product_master USING (product_id) LEFT JOIN seller_master USING (seller_id) "
    "LEFT JOIN customer_master c ON s.customer_id = c.customer_id"
)


CONSOLIDATED_COLUMNS = schema.SALE_COLUMNS + ["source", "known_since"]


def consolidated_sales(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Build one current sales table from the lake, both extracts and the change feed.

    ``<folder>/sales`` holds the newest version of every sale, partitioned by sale year, month and
    day. A deleted sale has no row. A sale whose newest version is not loadable is set aside whole in
    ``<folder>/set_aside``, with the rules that it breaks; its older versions do not return.
    """
    folder = folder or job_folder(spark, "consolidated_sales")
    extracts = [read_extract(spark, source_dir), read_table(spark, source_dir, "checked_sales", schema.EXTRACT_DDL)]
    shared_folder(spark)
    newest = newest_versions(read_lake_rows(spark, source_dir), extracts, read_changes(spark, source_dir)).checkpoint()
    present = newest.where((F.col("source") != "changes") | F.col("op").isin(*UPSERT_OPS))
    present.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/set_aside")
    loadable = add_date_parts(present.where(F.size("reasons") == 0).select(*CONSOLIDATED_COLUMNS))
    partitioned_write(loadable, f"{folder}/sales", mode="overwrite")
    return spark.read.schema(loadable.schema).parquet(f"{folder}/sales").select(*CONSOLIDATED_COLUMNS)


_VALUES_SQL = "product_id, customer_id, quantity, unit_price, amount, seller_id, region"

CONSOLIDATED_SALES_SQL = (
    "WITH pulled AS (SELECT * FROM legacy_sales UNION ALL SELECT * FROM checked_sales),\n"
    f"versions AS (SELECT sale_id, {STRICT_DATE_VALUE_SQL} AS sale_date, {_VALUES_SQL}, 'changes' AS source, "
    "changed_at AS known_since, 1 AS place, change_id, upper(op) AS op FROM legacy_sale_changes UNION ALL "
    f"SELECT sale_id, {STRICT_DATE_VALUE_SQL}, {_VALUES_SQL}, 'extract', extracted_at, 2, NULL, 'U' FROM pulled UNION ALL "
    f"SELECT sale_id, sale_date, {_VALUES_SQL}, 'lake', CAST(processed_on AS TIMESTAMP), 3, NULL, 'U' FROM lake_sales),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY known_since DESC NULLS LAST, place, "
    "change_id DESC NULLS LAST, sale_date NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, quantity NULLS LAST, "
    "unit_price NULLS LAST, amount NULLS LAST, seller_id NULLS LAST, region NULLS LAST) AS rn FROM versions)\n"
    f"SELECT sale_id, sale_date, {_VALUES_SQL}, source, known_since FROM ranked WHERE rn = 1 AND op IN ('I', 'U') AND {LOADABLE_SQL}"
)
