"""Synthetic sales in the shape of the legacy table, for trying the jobs without a source.

Rows are drawn on the executors from ``spark.range``: each value is a uniform draw taken
from the MD5 of (seed, row id, column name), so the same seed always gives the same table,
whatever the partitioning, and no random state lives on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.functions.money import line_total

# Domains of the generated columns (inclusive bounds).
FIRST_DAY = _dt.date(2023, 1, 1)
LAST_DAY = _dt.date(2023, 12, 31)
PRODUCTS = (101, 110)
CUSTOMERS = (1001, 2000)
QUANTITIES = (1, 10)
PRICE_CENTS = (1000, 10000)
SELLERS = (1, 20)
REGIONS = ["Norte", "Sul", "Leste", "Oeste", "Centro"]


def _uniform(seed: int, column: str, low: int, high: int) -> Column:
    """Integer drawn uniformly from [low, high] for each row id."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(column)))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + draw % F.lit(high - low + 1)).cast("bigint")


def generate_sales(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """``n`` synthetic sales with ids 1..n in the extract's schema (dates as ISO text)."""
    span = (LAST_DAY - FIRST_DAY).days
    rows = spark.range(1, n + 1).select(
        F.col("id").alias("sale_id"),
        F.date_format(F.date_add(F.lit(FIRST_DAY), _uniform(seed, "date", 0, span).cast("int")), "yyyy-MM-dd").alias("sale_date"),
        _uniform(seed, "product", *PRODUCTS).alias("product_id"),
        _uniform(seed, "customer", *CUSTOMERS).alias("customer_id"),
        _uniform(seed, "quantity", *QUANTITIES).cast("int").alias("quantity"),
        (_uniform(seed, "price", *PRICE_CENTS).cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("unit_price"),
        _uniform(seed, "seller", *SELLERS).alias("seller_id"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]), _uniform(seed, "region", 1, len(REGIONS)).cast("int")).alias("region"),
        F.current_timestamp().cast("timestamp_ntz").alias("extracted_at"),
    )
    return rows.withColumn("amount", line_total("quantity", "unit_price")).select(*schema.EXTRACT_COLUMNS)
