"""Jobs that write back to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake import schema
from vendalake.operators import cleaning
from vendalake.sources import jdbc
from vendalake.sources.tables import read_extract


def sale_types(rows: DataFrame) -> DataFrame:
    """The extraction time as a timestamp without time zone, which JDBC reads with one."""
    return rows.withColumn("extracted_at", rows["extracted_at"].cast("timestamp_ntz"))


def legacy_table_extract(spark: SparkSession, url: str, table: str, num_partitions: int = 16, **options) -> DataFrame:
    """The whole legacy sales table, read in parallel ranges of sale_id with the extract's types."""
    rows = jdbc.parallel_scan(spark, url, table, "sale_id", num_partitions, jdbc.LEGACY_CUSTOM_SCHEMA, **options)
    return sale_types(rows).select(*schema.EXTRACT_COLUMNS)


def legacy_full_reload(
    spark: SparkSession, source_dir: str, url: str, table: str, batch_size: int = 1000, **options
) -> DataFrame:
    """Refill a relational sales table with the raw extract (create if absent, empty, load)
    and read it back with the source's declared types."""
    jdbc.jdbc_full_reload(read_extract(spark, source_dir), url, table, batch_size, **options)
    rows = jdbc.jdbc_schema_override(spark, url, table, jdbc.LEGACY_CUSTOM_SCHEMA, **options)
    return sale_types(rows).select(*schema.EXTRACT_COLUMNS)


def legacy_batch_append(
    spark: SparkSession, source_dir: str, url: str, table: str, batch_size: int = 10, **options
) -> DataFrame:
    """Append the silver rows to an existing relational table in batches and read it back."""
    silver = cleaning.silver_sales(read_extract(spark, source_dir))
    jdbc.jdbc_batch_append(silver, url, table, batch_size, **options)
    return sale_types(jdbc.jdbc_scan(spark, url, table, **options))
