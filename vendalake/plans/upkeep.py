"""Keeping an existing lake table right: bringing it up to date with a new extract, and
repairing it after a load that ran twice.

Both jobs change only the day partitions that need it. They leave what they set aside, and one
row of counts, in the job's folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.operators.cleaning import dedup_by_key
from vendalake.plans.loading import checked_silver, open_lake, rewrite_sales
from vendalake.plans.sqlparts import LOADABLE_SQL, SILVER_SQL
from vendalake.session import shared_folder
from vendalake.sources import lake
from vendalake.sources.tables import read_extract, read_lake_rows

#: A day partition with more files than this is gathered into few.
FILES_PER_DAY = 4


def merge_extract(spark: SparkSession, table: str, bronze: DataFrame, folder: str, on: _dt.date | str | None = None) -> None:
    """Add the extract's new sales to the lake table and replace those that changed or are stored more than once.

    A sale that the table holds in one row with the same values stays untouched, so that a second
    run changes nothing. ``<folder>/quarantine`` gets the silver rows that are not loadable, with
    reasons, and ``<folder>/counts`` the numbers of sales added, replaced and set aside.
    """
    shared_folder(spark)
    silver = checked_silver(bronze, on).checkpoint()
    silver.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    held = lake.lake_scan(spark, table).groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*schema.SALE_COLUMNS)).alias("held")
    )
    same = (F.col("copies") == 1) & F.col("held").eqNullSafe(F.struct(*schema.SALE_COLUMNS))
    changed = (
        silver.where(F.size("reasons") == 0).join(held, "sale_id", "left").where(~F.coalesce(same, F.lit(False)))
        .select(*schema.LAKE_COLUMNS, F.col("copies").isNull().alias("is_new")).checkpoint()
    )
    rewrite_sales(spark, table, changed.select("sale_id"), changed.drop("is_new"))
    counts = changed.agg(F.count_if("is_new").alias("added"), F.count_if(~F.col("is_new")).alias("replaced"))
    aside = spark.read.parquet(f"{folder}/quarantine").agg(F.count(F.lit(1)).alias("set_aside"))
    counts.join(F.broadcast(aside)).write.mode("overwrite").parquet(f"{folder}/counts")


def merge_extract_into_lake(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None, table: str | None = None
) -> DataFrame:
    """Bring the lake up to date with the extract and return its rows."""
    table, folder = open_lake(spark, "merge_extract", read_lake_rows(spark, source_dir), table)
    merge_extract(spark, table, read_extract(spark, source_dir), folder, on)
    return lake.lake_scan(spark, table)


MERGE_EXTRACT_INTO_LAKE_SQL = (
    "WITH fresh AS (SELECT * FROM (" + SILVER_SQL + f") s WHERE {LOADABLE_SQL}),\n"
    "single AS (SELECT sale_id FROM lake_sales GROUP BY sale_id HAVING count(*) = 1),\n"
    "same AS (SELECT l.* FROM lake_sales l JOIN single USING (sale_id) JOIN fresh f ON l.sale_id = f.sale_id AND "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM f.{c}" for c in schema.SALE_COLUMNS) + ")\n"
    "SELECT * FROM lake_sales WHERE sale_id NOT IN (SELECT sale_id FROM fresh) UNION ALL SELECT * FROM same UNION ALL "
    f"SELECT {', '.join(schema.SALE_COLUMNS)}, current_date, CAST(year(sale_date) AS INTEGER), CAST(month(sale_date) AS INTEGER), "
    "CAST(day(sale_date) AS INTEGER) FROM fresh WHERE sale_id NOT IN (SELECT sale_id FROM same)"
)


def gather_files(spark: SparkSession, table: str, most: int = FILES_PER_DAY) -> None:
    """Write the days that have more than ``most`` files anew, in few files."""
    rows = spark.table(table)
    files = rows.groupBy(*schema.PARTITION_COLUMNS).agg(F.count_distinct("_metadata.file_path").alias("files"))
    days = files.where(F.col("files") > most).checkpoint()
    if not days.isEmpty():
        lake.overwrite_partitions(rows.where(lake.days_filter(days)), table)


def repair_table(spark: SparkSession, table: str, folder: str) -> None:
    """Leave one row per sale in the lake table: the first by its values, NULLs last.

    ``<folder>/removed`` keeps the removed rows that differ from their survivor, and
    ``<folder>/counts`` the number of all removed rows. Days with many files are gathered into few.
    """
    shared_folder(spark)
    rows = lake.lake_scan(spark, table)
    repeated = rows.groupBy("sale_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = rows.join(repeated, "sale_id").checkpoint()
    survivors = dedup_by_key(copies, ["sale_id"], [*schema.SALE_COLUMNS[1:], "processed_on"]).checkpoint()
    whole = F.struct(*schema.LAKE_COLUMNS)
    beside = survivors.select("sale_id", whole.alias("survivor"))
    copies.join(beside, "sale_id").where(whole != F.col("survivor")).select(*schema.LAKE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/removed")
    survivors.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("removed")).write.mode("overwrite").parquet(f"{folder}/counts")
    rewrite_sales(spark, table, survivors.select("sale_id"), survivors.select(*schema.LAKE_COLUMNS))
    gather_files(spark, table)


def repair_lake_table(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Repair the lake after a load that ran twice and return its rows."""
    table, folder = open_lake(spark, "repair_lake", read_lake_rows(spark, source_dir), table)
    repair_table(spark, table, folder)
    return lake.lake_scan(spark, table)


REPAIR_LAKE_TABLE_SQL = (
    "SELECT * FROM lake_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in [*schema.SALE_COLUMNS[1:], "processed_on"]) + ") = 1"
)
