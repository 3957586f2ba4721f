"""Read the extract, the change feed, the masters and the lake from a folder of Parquet tables.

Each table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of files). The
extract and the change feed are read with their declared schemas so that the sale date stays
text and money is ``decimal(10,2)``; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake import schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path of table ``name`` for a streaming file source.

    The streaming source only takes folders or globs; writing the last letter as a
    one-character class (``legacy_sales.parque[t]``) makes the path a glob that matches
    exactly the table, whether it is one file or a folder of files.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(folder, name))


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The raw legacy extract (bronze): every row as pulled, repeats included."""
    return read_table(spark, folder, "legacy_sales", schema.EXTRACT_DDL)


def read_lake_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the lake table as an earlier load left them."""
    return read_table(spark, folder, "lake_sales", schema.LAKE_DDL)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy table's change feed."""
    return read_table(spark, folder, "legacy_sale_changes", schema.CHANGES_DDL)


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_master", schema.CUSTOMER_MASTER_DDL)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_master", schema.PRODUCT_MASTER_DDL)


def read_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seller_master", schema.SELLER_MASTER_DDL)
