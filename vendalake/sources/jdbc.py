"""Relational tables over JDBC: the legacy source and its reload targets.

Reads can be split into ranges of a numeric column so that many executors pull the table
at once; writes are done by the executors, each in batches of ``batchsize`` rows per
statement, with no rows passing through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vendalake import schema

# Source column types as the extract reads them: the date stays text, money is decimal(10,2).
LEGACY_CUSTOM_SCHEMA = schema.EXTRACT_DDL.replace("TIMESTAMP_NTZ", "TIMESTAMP")


def read_options(
    url: str,
    table: str,
    driver: str | None = None,
    custom_schema: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options of a JDBC read. A partition column with bounds splits the read into
    ``num_partitions`` range queries (the bounds only shape the ranges; no row is filtered)."""
    options = {"url": url, "dbtable": table, **extra}
    if driver:
        options["driver"] = driver
    if custom_schema:
        options["customSchema"] = custom_schema
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    if fetch_size:
        options["fetchsize"] = str(fetch_size)
    return options


def range_bounds(spark: SparkSession, url: str, table: str, column: str, **options) -> dict[str, int]:
    """The least and greatest value of a numeric column, found by the database itself.

    They bound the ranges of a parallel read. An empty table, or one with NULLs only, gives 0 and 0.
    """
    ends = f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) ends"
    row = spark.read.format("jdbc").options(**read_options(url, ends, **options)).load().first()
    return {"lower_bound": int(row.low or 0), "upper_bound": int(row.high or 0)}


def parallel_scan(
    spark: SparkSession, url: str, table: str, column: str = "sale_id", num_partitions: int = 16, custom_schema: str | None = None, **options
) -> DataFrame:
    """Read a whole table in ``num_partitions`` ranges of a numeric ``column``, whose bounds are looked up first."""
    bounds = range_bounds(spark, url, table, column, **options)
    return jdbc_scan(
        spark, url, table, partition_column=column, num_partitions=num_partitions, custom_schema=custom_schema, **bounds, **options
    )


def jdbc_scan(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Read a whole relational table (optionally as parallel range reads)."""
    return spark.read.format("jdbc").options(**read_options(url, table, **options)).load()


def jdbc_schema_override(spark: SparkSession, url: str, table: str, ddl: str, **options) -> DataFrame:
    """Read a table forcing column types, e.g. a date as text and money as decimal(10,2)."""
    return jdbc_scan(spark, url, table, custom_schema=ddl, **options)


def write_options(url: str, table: str, batch_size: int = 1000, driver: str | None = None, **extra) -> dict[str, str]:
    """Options of a JDBC write: ``batchsize`` rows per INSERT batch."""
    options = {"url": url, "dbtable": table, "batchsize": str(batch_size), **extra}
    if driver:
        options["driver"] = driver
    return options


def _write(df: DataFrame, mode: str, options: dict[str, str]) -> int:
    written = Observation("jdbc_rows")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.format("jdbc").options(**options).mode(mode).save()
    return int(written.get["rows"])


def jdbc_full_reload(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options) -> int:
    """Create the table if absent, empty it, load ``df``; safe to repeat. Returns rows written.

    ``truncate`` keeps an existing table's definition and only removes its rows.
    """
    return _write(df, "overwrite", write_options(url, table, batch_size, truncate="true", **options))


def jdbc_batch_append(df: DataFrame, url: str, table: str, batch_size: int = 10, **options) -> int:
    """Append rows to an existing table in batches of ``batch_size`` rows; returns rows written.

    Values are bound as typed parameters, so NULL stays NULL and quotes, commas, accents
    and date-shaped text are stored as given.
    """
    return _write(df, "append", write_options(url, table, batch_size, **options))
